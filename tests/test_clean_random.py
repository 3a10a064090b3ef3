"""Cleaning rules on generated text, compared with plain Python readings."""

import random

from pyspark.sql import functions as F

from sparkmart.functions import clean as C
from tests import bruteforce as B

ALPHABET = "0123456789 -.+,eE\tTa:/Z"


def generated(n=3000, seed=7):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        kind = rng.random()
        if kind < 0.3:
            s = "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8)))
        elif kind < 0.6:
            s = f"{rng.choice(['', ' ', '-', '+'])}{rng.randint(0, 10**rng.randint(1, 22))}" \
                f"{rng.choice(['', '.', '.5', '.05', '.005', '.125', '.999'])}{rng.choice(['', ' ', '  '])}"
        else:
            s = f"{rng.choice([' ', ''])}{rng.randint(1, 2100):04d}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}" \
                f"{rng.choice(['', ' ', ' 10:00', 'T00:00Z', 'x', '\\n'])}"
        out.append(s)
    return out + [None]


def test_rules_match_python_readings(spark):
    values = generated()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", C.parse_id("v").alias("id"), C.parse_amount("v").alias("amount"),
                     C.parse_date_strict("v").alias("d"), C.parse_date_prefix("v").alias("p"),
                     C.normalize_status("v").alias("s")).collect()
    for r in rows:
        v = values[r.i]
        assert r.id == B.clean_id(v), v
        assert r.amount == B.clean_amount(v), v
        assert r.d == B.clean_date(v), v
        assert r.p == B.clean_date_prefix(v), v
        assert r.s == B.clean_status(v), v


def test_amount_law_on_generated_text(spark):
    df = spark.createDataFrame([(v,) for v in generated(seed=11)], "v string")
    bad = df.where(F.col("v").isNotNull()
                   & (C.parse_amount("v").isNull() == C.invalid_amount_raw("v").isNull())).count()
    assert bad == 0
