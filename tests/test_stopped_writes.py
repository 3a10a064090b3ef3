"""Stored tables after a stop inside a write: the next access completes it."""

import ast
import datetime as dt
from collections import Counter
from pathlib import Path

import pytest

import sparkmart
from sparkmart.operators.graph import connected_nodes

SCHEMA = "id int, day date, value string, txn_month string"


class Stopped(Exception):
    pass


def test_a_long_chain_is_one_component(spark, monkeypatch):
    chain = [*range(1, 2001), 0]
    edges = spark.createDataFrame([*zip(chain, chain[1:], strict=False), (5000, 5000), (6001, 6000), (None, 1)], "a int, b int")
    passes = []
    from sparkmart.operators import graph
    real = graph.checkpointed
    monkeypatch.setattr(graph, "checkpointed", lambda df: passes.append(1) or real(df))
    found = {r.node: r.component for r in connected_nodes(edges, "a", "b").collect()}
    assert len(passes) < 30
    assert found == dict.fromkeys(range(2001), 0) | {5000: 5000, 6000: 6000, 6001: 6000}


def test_no_top_level_name_is_defined_twice():
    for path in Path(sparkmart.__file__).parent.rglob("*.py"):
        names = [n.name for n in ast.parse(path.read_text()).body if isinstance(n, ast.FunctionDef | ast.ClassDef)]
        assert [n for n, times in Counter(names).items() if times > 1] == [], path
