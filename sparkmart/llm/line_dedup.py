"""Removal of repeated runs of lines, by a suffix array over line ids.

Lines that occur once end every run, so only repeated lines enter the array. A
prefix-doubling round ranks the runs of twice the length of the round before:
pairs of neighbouring ranks are sorted and numbered, and runs that share a rank
form one interval of the suffix array with a common prefix of that length. A
repeated run counts from a number of words on, and as every line has a word,
intervals of at most that many lines tell whether a line lies in a long enough
run with an earlier copy. Such lines are deleted; the first copy of a run stays.
Where copies overlap, as in one line over and over, one turn of what repeats stays.
Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.llm.common import documents
from sparkmart.session import checkpointed

#: Words that a run of lines needs at least.
RUN_WORDS = 10

#: White space around and between words.
SPACES = " \t\n\x0b\f\r"


def _numbered(runs: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Distinct ``keys`` that occur twice or more, numbered in sorted order."""
    repeated = runs.groupBy(*keys).agg(F.count("*").alias("_times")).where("_times > 1")
    return checkpointed(repeated.select(*keys).orderBy(*keys).withColumn(name, F.monotonically_increasing_id()))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   run_words: int = RUN_WORDS) -> DataFrame:
    """``(_doc, _lines)``: for each document with lines to delete, their
    positions. ``_doc`` is the id with a hash of the text, so documents that
    share an id stay apart and equal rows are one document."""
    text = F.col(text_col)
    spread = docs.where(text.isNotNull()).select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text")).alias("_doc"),
                         F.split(text, "\n").alias("_split")).dropDuplicates(["_doc"])
    lines = (spread.select("_doc", F.explode(F.filter(
                 F.transform("_split", lambda line, at: F.struct(at.alias("at"), F.btrim(line, F.lit(SPACES)).alias("line"))),
                 lambda x: x["line"] != "")).alias("_x"))
             .select("_doc", F.col("_x.at").alias("_at"), F.xxhash64("_x.line").alias("_h"),
                     F.xxhash64(F.lit(1), "_x.line").alias("_g"),
                     F.size(F.split("_x.line", "[ \\t\\n\\x0B\\f\\r]+")).alias("_words")))
    in_order = Window.partitionBy("_doc").orderBy("_at")
    lines = checkpointed(lines.withColumn("_seq", F.row_number().over(in_order)))
    runs = lines.join(_numbered(lines, ["_h", "_g"], "_r0"), ["_h", "_g"]).drop("_h", "_g")
    size, levels = 1, ["_r0"]
    by_line = Window.partitionBy("_doc").orderBy("_seq")
    while 2 * size <= run_words:
        here, there = levels[-1], "_next"
        runs = checkpointed(runs.withColumn(there, F.first(here).over(by_line.rangeBetween(size, size))))
        levels.append(f"_r{len(levels)}")
        pairs = _numbered(runs.where(f"{here} is not null and {there} is not null"), [here, there], levels[-1])
        runs = runs.join(pairs, [here, there], "left").drop(there)
        size *= 2
    ahead = by_line.rangeBetween(0, run_words - 1)
    runs = runs.withColumn("_ahead", F.collect_list(F.struct("_seq", "_at", "_words", F.array(*levels).alias("r"))).over(ahead))
    windows = runs.select("_doc", "_seq", "_ahead", F.explode(F.sequence(F.lit(1), F.size("_ahead"))).alias("_n"))
    words = "aggregate(slice(_ahead, 1, _n), 0, (total, x) -> total + x._words)"
    level = "length(bin(_n)) - 1"
    windows = (windows.withColumn("_total", F.expr(words))
               .where(f"_ahead[_n - 1]._seq = _seq + _n - 1 and _total >= {run_words} and (_total - _ahead[0]._words < {run_words}"
                      f" or _total - _ahead[_n - 1]._words < {run_words})")
               .select("_doc", "_seq", "_n", F.expr(f"_ahead[0].r[{level}]").alias("_a"),
                       F.expr(f"_ahead[_n - shiftleft(1, {level})].r[{level}]").alias("_b"),
                       F.expr("transform(slice(_ahead, 1, _n), x -> x._at)").alias("_lines"))
               .where("_a is not null and _b is not null"))
    windows = checkpointed(windows)
    firsts = windows.groupBy("_n", "_a", "_b").agg(F.min(F.struct("_doc", "_seq")).alias("_first"), F.count("*").alias("_times"))
    # Stored apart from the join, so that Spark can split the windows of a very common run.
    later = (windows.join(checkpointed(firsts.where("_times > 1")), ["_n", "_a", "_b"])
             .where(F.struct("_doc", "_seq") > F.col("_first")))
    return later.groupBy("_doc").agg(F.array_distinct(F.flatten(F.collect_list("_lines"))).alias("_lines"))


def delete_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from
    ``text_col``. Copies are ordered by id, then by place in the text; a null id
    comes first. Null texts stay null, and a text made up of copies alone becomes
    empty. Lines are compared without outer white space."""
    cut = repeated_lines(docs, id_col, text_col, run_words)
    cut = cut.select(F.col("_doc.id").alias("_cut_id"), F.col("_doc.text").alias("_cut_text"), "_lines")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    text = F.col("_row")[text_col]
    joined = rows.join(cut, F.col("_row")[id_col].eqNullSafe(F.col("_cut_id")) & (F.xxhash64(text) == F.col("_cut_text")), "left")
    joined = joined.select("_row", "_lines", F.when(F.col("_lines").isNotNull(), F.split(text, "\n")).alias("_split"))
    left = F.expr("concat_ws('\n', transform(array_except(sequence(0, size(_split) - 1), _lines), i -> _split[i]))")
    shorter = F.when(F.col("_lines").isNull(), text).otherwise(left)
    return joined.select(*(shorter.alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns))


def without_repeated_runs(docs: DataFrame) -> DataFrame:
    """``docs`` without later copies of line runs; lengths stay true."""
    out = delete_repeated_runs(docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else out


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without repeated line runs."""
    return delete_repeated_runs(documents(spark, root).select("doc_id", "text"))
