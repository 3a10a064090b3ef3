"""Quality rules: fixed base rules and robust multivariate outliers.

For every language and source the centre and covariance of the documents'
transformed statistics are estimated by the minimum covariance determinant:
concentration steps refit them to the closer part of the documents until a few
passes have settled them, from two starts of which the one of lesser determinant
counts. Documents far away by Mahalanobis distance are rejected. Everything runs
on DataFrame functions; sums are exact decimals, so the verdicts do not depend
on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.llm.common import documents
from sparkmart.session import checkpointed, fresh_path

#: White space between words, and the characters that count as symbols.
SPACES, SYMBOLS = " \t\n\x0b\f\r", "#*$%&|<>"

#: Statistics of a text, all long.
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text but with the columns of ``STATISTICS``, which
    must be new names. A null text has no words.

    Repeated three-word windows are found in each row's own array: window hashes
    are sorted with their positions, so equal windows lie side by side."""
    kept = [F.col(c) for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = docs.select(*kept, text.alias("_text"), F.btrim(text, F.lit(SPACES)).alias("_trimmed"))
    split = trimmed.select(
        *kept,
        F.when(F.col("_trimmed") == "", F.array().cast("array<string>"))
        .otherwise(F.split("_trimmed", "[ \\t\\n\\x0B\\f\\r]+")).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("_lines"),
        F.length(F.translate("_text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"))
    counted = split.select(
        *kept, "word_chars", "n_symbols", F.size("_words").cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_hashes"))
    windows = counted.select(
        *kept, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.expr("if(n_words < 3, array(), sort_array(transform(sequence(0, int(n_words) - 3), i -> struct("
               "xxhash64(_hashes[i], _hashes[i + 1], _hashes[i + 2]) as hash, i as at))))").alias("_windows"))
    repeated = windows.select(
        *kept, *STATISTICS[:4],
        F.expr("filter(transform(_windows, (x, k) -> if("
               "x.hash <=> get(_windows, k - 1).hash or x.hash <=> get(_windows, k + 1).hash,"
               " x.at, null)), x -> x is not null)").alias("_starts"))
    return repeated.select(
        *kept, *STATISTICS[:4],
        F.expr("size(array_distinct(flatten(transform(_starts, x -> array(x, x + 1, x + 2)))))").cast("long")
        .alias("n_repeat_words"))


#: Share of a group's documents that its estimates rest on, and the factor that
#: makes their covariance that of all documents if these are normal (4 features).
CENTRAL, CONSISTENCY = 0.75, 1.485

#: Rounds of concentration steps.
STEPS = 3

#: Squared distance beyond which a document is an outlier: one in a million of
#: normal documents (chi squared, 4 degrees of freedom).
CUTOFF = 33.4

#: Groups (of 14 numbers each) up to which their estimates are sent to every
#: task; with more, documents and estimates are joined by a shuffle.
BROADCAST_GROUPS = 100_000

#: Per feature, variation that is never unusual, as a standard deviation: log of
#: the mean word length, and logs of 1 + symbols, repeated lines and repeated
#: words per hundred words.
USUAL = (0.05, 0.5, 0.5, 1.0)

# Features are whole multiples of 1/1024, so that sums are exact.
_UNIT = 1024
_N = len(USUAL)
_PAIRS = [(i, j) for i in range(_N) for j in range(i + 1)]


def base_failed() -> Column:
    """Fewer than 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _features() -> list[str]:
    """The transformed statistics ``_x0`` to ``_x3`` as multiples of 1/1024."""
    rates = ["ln(greatest(word_chars, 1) / greatest(n_words, 1))",
             *(f"log1p(100 * {c} / greatest(n_words, 1))" for c in ("n_symbols", "n_dup_lines", "n_repeat_words"))]
    return [f"cast(round({rate} * {_UNIT}) as long) as _x{i}" for i, rate in enumerate(rates)]


def _less(value: str, products: list[str]) -> str:
    return " - ".join([value, *products])


def _estimates(points: DataFrame) -> DataFrame:
    """Centre ``_m`` and Cholesky factor ``_l`` of the covariance for each
    ``_group`` and ``_start``, and the logarithm of its determinant."""
    sums = [F.expr(f"cast(sum(cast(_x{i} as decimal(20,0))) as double) as _s{i}") for i in range(_N)]
    sums += [F.expr(f"cast(sum(cast(_x{i} * _x{j} as decimal(20,0))) as double) as _s{i}{j}") for i, j in _PAIRS]
    model = points.groupBy("_group", "_start").agg(F.expr("count(*) as _n"), *sums)
    for column in range(_N):
        factors = []
        for i in range(column, _N):
            spread = f"{CONSISTENCY} * (_s{i}{column} / _n - _s{i} * _s{column} / _n / _n)"
            if i == column:
                spread = f"greatest({spread}, 0) + {(USUAL[i] * _UNIT) ** 2} * (1 + 50 / _n)"
            rest = _less(spread, [f"_l{i}{k} * _l{column}{k}" for k in range(column)])
            factors.append((i, f"sqrt({rest})" if i == column else f"({rest})"))
        model = model.selectExpr("*", *(f"{rest} as _l{i}{column}" for i, rest in factors[:1]))
        model = model.selectExpr("*", *(f"{rest} / _l{column}{column} as _l{i}{column}" for i, rest in factors[1:]))
    size = " + ".join(f"ln(_l{i}{i})" for i in range(_N))
    return model.selectExpr("_group", "_start", f"{size} as _size", *(f"_s{i} / _n as _m{i}" for i in range(_N)),
                            *(f"_l{i}{j}" for i, j in _PAIRS))


def _with_distance(points: DataFrame, model: DataFrame) -> DataFrame:
    """``points`` joined to their group's estimates, with the squared
    Mahalanobis distance ``_far``."""
    joined = points.join(model, "_group", "left")
    for i in range(_N):
        rest = _less(f"_x{i} - _m{i}", [f"_l{i}{k} * _y{k}" for k in range(i)])
        joined = joined.selectExpr("*", f"({rest}) / _l{i}{i} as _y{i}")
    start = ["_start"] if "_start" in model.columns else []
    return joined.selectExpr(*(f"`{c}`" for c in points.columns), *start, " + ".join(f"_y{i} * _y{i}" for i in range(_N)) + " as _far")


def _sent(model: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """What to do to tables with a row per group of ``model`` before a join:
    send them to every task if they are small, else leave them to a shuffle."""
    few = model.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS
    return F.broadcast if few else lambda table: table


def fit(statistics: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Robust estimates for every group of documents that pass the base rules.
    ``statistics`` has the group columns and those of ``STATISTICS``; it is read
    in every step and should be stored. Null group values are values of their
    own. The fewer documents a group has, the more variation is usual in it."""
    points = statistics.where(~base_failed()).select(F.struct(*groups).alias("_group"), *map(F.expr, _features()))
    plain = F.when((F.col("_x1") == 0) & (F.col("_x2") == 0), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    model = checkpointed(_estimates(points.withColumn("_start", F.explode(plain))))
    sent = _sent(model)
    for _ in range(STEPS):
        placed = (_with_distance(points, sent(model))
                  .withColumn("_ring", F.floor(F.log1p("_far") * 256)))
        rings = placed.groupBy("_group", "_start", "_ring").agg(F.count("*").alias("_in"))
        outwards = Window.partitionBy("_group", "_start").orderBy("_ring")
        whole = Window.partitionBy("_group", "_start")
        edge = (rings.select("_group", "_start", "_ring", (F.sum("_in").over(outwards) - F.col("_in")).alias("_closer"),
                             F.sum("_in").over(whole).alias("_all"))
                .where(F.col("_closer") < CENTRAL * F.col("_all"))
                .groupBy("_group", "_start").agg(F.max("_ring").alias("_edge")))
        central = placed.join(sent(edge), ["_group", "_start"]).where("_ring <= _edge")
        model = checkpointed(_estimates(central))
    tightest = model.groupBy("_group").agg(F.min_by(F.struct(*model.columns[1:]), F.struct("_size", "_start")).alias("_best"))
    return checkpointed(tightest.select("_group", "_best.*").drop("_start", "_size"))


def judge(statistics: DataFrame, model: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``statistics`` with ``base_failed``, ``distance`` (null where no estimates
    exist) and ``kept``: whether base rules and distance let a document pass.

    ``kept`` is one condition that needs the estimates, so a filter on it runs
    after the statistics; pushed below them, it would compute them anew for every
    word."""
    points = statistics.select("*", F.struct(*groups).alias("_group"), *map(F.expr, _features()))
    placed = _with_distance(points, _sent(model)(model))
    return (placed.withColumn("base_failed", base_failed()).withColumn("distance", F.sqrt("_far"))
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(F.coalesce(F.col("_far") <= CUTOFF, F.lit(True))))
            .drop("_group", "_far", *(f"_x{i}" for i in range(_N))))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those that the rules reject, all columns unchanged. The
    documents are stored with their statistics, so these are computed once; fitting
    reads the statistics alone."""
    path = fresh_path(docs.sparkSession, "document-statistics")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), "lang", "source", "text")
    text_statistics(rows).drop("text").write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    return judge(stored, fit(stored.drop("_row"))).where("kept").select("_row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = documents(spark, root).select("doc_id", "lang", "source", "text")
    statistics = checkpointed(text_statistics(docs))
    return judge(statistics, fit(statistics)).select("doc_id", *STATISTICS, "base_failed", "kept", "distance")
