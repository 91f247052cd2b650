"""Quality rules for web text: fixed limits, and robust outliers per language and source.

Each text is reduced to a few counts in one scan. Rows with the same language
and source form a cell, and a minimum-covariance-determinant (MCD) estimate
of each cell's centre and spread is fitted to the tightest half of its rows,
so that junk doesn't widen what counts as normal while most rows are clean.
Each estimate is drawn towards that of the whole language, which decides in
cells of few rows and hardly matters in large ones. A row whose Mahalanobis
distance from its cell's centre is too large is rejected.

All of it is DataFrame expressions and partial aggregates. A cell with a
large share of all rows is summed up in every task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from picsift.llm.staging import staged, table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Each feature, and the least standard deviation that it is taken to have: most clean
#: texts have no symbols or repeats at all, and a few of them are no reason to reject one.
#: Each is small enough that its feature alone can reject a text.
FEATURES = {
    "log_word_length": ("ln(word_chars / n_words)", 0.05),
    "symbol_rate": ("sqrt(n_symbols / n_words)", 0.05),
    "line_repeats": ("sqrt(n_dup_lines / n_words)", 0.06),
    "word_repeats": ("sqrt(n_repeat_words / n_words)", 0.08),
}
#: Share of a cell's rows that an estimate is fitted to, and what the variances of that
#: share are multiplied by to state those of all rows (for normal data with four features).
CORE_SHARE, CORE_FACTOR = 0.5, 2.11
#: The variances of a core of k rows are raised by this / k besides, since few rows understate them.
FEW_ROWS = 30
#: Squared distance beyond which a row is an outlier: a chance of 4e-8 for normal data.
MAX_DISTANCE = 40.0
REFITS = 3
#: A cell's estimate is drawn towards its language's as if so many more rows had that one's.
LANGUAGE_ROWS = 5

#: Up to so many repeated windows are looked up in a list; more are found by sorting positions.
_FEW = 32


def text_statistics(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` with the counts of their texts in place of ``text`` (null: empty).

    Words are runs without ASCII white space. ``word_chars`` counts the code
    points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside three-word windows that occur twice or
    more in the text.
    """
    steps = [
        {"text": F.expr("coalesce(text, '')")},
        {"__spaced": reduce(lambda text, space: F.replace(text, F.lit(space), F.lit(" ")), "\t\n\v\f\r", F.col("text"))},
        {
            "__words": F.expr("array_remove(split(__spaced, ' '), '')"),
            "__lines": F.expr(r"filter(split(text, '\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')"),
            "word_chars": F.expr("cast(length(replace(__spaced, ' ', '')) as long)"),
            "n_symbols": F.expr("cast(regexp_count(text, '[#*$%&|<>]') as long)"),
        },
        {
            "n_words": F.expr("cast(size(__words) as long)"),
            "n_dup_lines": F.expr("cast(size(__lines) - size(array_distinct(__lines)) as long)"),
            "__windows": F.expr(
                "transform(slice(__words, 3, greatest(size(__words) - 2, 0)),"
                " (word, i) -> xxhash64(__words[i], __words[i + 1], word))"
            ),
        },
        # Most texts repeat no window, which a hash set tells fastest.
        {"__sorted": F.expr("case when size(array_distinct(__windows)) < size(__windows) then sort_array(__windows) end")},
        {"__repeated": F.expr("array_distinct(filter(__sorted, (w, i) -> w = get(__sorted, i + 1)))")},
        {
            "__placed": F.expr(
                f"case when size(__repeated) > {_FEW} then sort_array(transform(__windows, (w, i) -> struct(w, i))) end"
            )
        },
        {
            "__places": F.expr(
                f"""case when size(__repeated) between 1 and {_FEW} then
                    filter(transform(__windows, (w, i) -> if(array_contains(__repeated, w), i, -1)), i -> i >= 0)
                else sort_array(transform(filter(__placed, (x, i) ->
                    x.w = get(__placed, i - 1).w or x.w = get(__placed, i + 1).w), x -> x.i)) end"""
            )
        },
        {
            "n_repeat_words": F.expr(
                """coalesce(aggregate(__places, struct(0L as n, -3 as last),
                    (sum, i) -> struct(sum.n + least(3, i - sum.last) as n, i as last)).n, 0L)"""
            )
        },
    ]
    for step in steps:
        documents = documents.withColumns(step)
    return documents.drop("text", *(name for step in steps for name in step if name.startswith("__")))


def _distance(estimate: str = "e") -> Column:
    """Squared Mahalanobis distance of a row from the joined estimate, by forward substitution."""
    scaled: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"{estimate}.mean_{i}")
        for j, earlier in enumerate(scaled):
            rest = rest - F.col(f"{estimate}.root_{i}{j}") * earlier
        scaled.append(rest / F.col(f"{estimate}.root_{i}{i}"))
    return sum((x * x for x in scaled[1:]), scaled[0] * scaled[0])


def _estimates(rows: DataFrame) -> DataFrame:
    """Mean vector and covariance matrix of each cell, given its core rows."""
    names, floors = list(FEATURES), [floor for _, floor in FEATURES.values()]
    factor = F.lit(CORE_FACTOR) * (1 + FEW_ROWS / F.count("*"))
    return rows.groupBy("cell").agg(
        (F.count("*") / CORE_SHARE).alias("n"),
        *(F.avg(name).alias(f"mean_{i}") for i, name in enumerate(names)),
        *(
            (factor * F.covar_pop(names[i], names[j]) + (floors[i] ** 2 if i == j else 0.0)).alias(f"cov_{i}{j}")
            for i in range(len(names))
            for j in range(i + 1)
        ),
    )


def _with_roots(estimates: DataFrame) -> DataFrame:
    """Add the Cholesky roots of the covariance matrices."""
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"root_{i}{k}") * F.col(f"root_{j}{k}")
            estimates = estimates.withColumn(f"root_{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"root_{j}{j}"))
    return estimates


def _drawn_to_language(estimates: DataFrame, cells: DataFrame) -> DataFrame:
    """Each cell's estimate, weighted by its rows, with its language's; ``cells``: cell, language."""
    own, whole = estimates.alias("own"), estimates.alias("whole")
    both = cells.join(own, "cell").join(whole, F.expr("language = whole.cell"))
    values = [name for name in estimates.columns if name.startswith(("mean_", "cov_"))]
    drawn = [
        F.expr(f"(own.n * own.{name} + {LANGUAGE_ROWS} * whole.{name}) / (own.n + {LANGUAGE_ROWS})").alias(name)
        for name in values
    ]
    return _with_roots(both.select("own.cell", *drawn))


def _robust_estimates(rows: DataFrame) -> DataFrame:
    """The MCD estimate of each cell: refit to the rows nearest to the last estimate, a few times."""
    steps = [k / 20 for k in range(21)]
    ranks = rows.groupBy("cell").agg(*(F.percentile_approx(name, steps, 1000).alias(name) for name in FEATURES))
    # The shortest range that holds half of the values: its width, and its middle.
    halves = {
        name: F.array_min(F.array(*(
            F.struct((F.col(name)[k + 10] - F.col(name)[k]).alias("width"), ((F.col(name)[k + 10] + F.col(name)[k]) / 2).alias("middle"))
            for k in range(11)
        ))).alias(name)
        for name in FEATURES
    }
    middle = ranks.select("cell", *halves.values())
    start = [F.col(name)["middle"].alias(f"mean_{i}") for i, name in enumerate(FEATURES)]
    for i, (name, (_, floor)) in enumerate(FEATURES.items()):
        # For normal data it is 1.35 standard deviations wide.
        spread = F.greatest(F.col(name)["width"] / 1.35, F.lit(floor))
        start += [(spread if i == j else F.lit(0.0)).alias(f"root_{i}{j}") for j in range(i + 1)]
    estimates = middle.select("cell", *start)
    for _ in range(REFITS):
        near = rows.join(estimates.alias("e"), "cell").select(rows["*"], _distance().alias("distance"))
        limits = near.groupBy("cell").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        core = near.join(limits, "cell").where(F.col("distance") <= F.col("limit"))
        estimates = _with_roots(staged(_estimates(core), "estimates"))
    return estimates


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text, lang, source): its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than MIN_WORDS words, or with more
    than MAX_REPEAT_PERCENT of their words in repeated windows. The others are
    kept unless they are outliers of their cell; ``distance`` is null for
    failed ones. Null is a language and a source of its own; null and blank
    texts fail.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    counted = text_statistics(documents.select("doc_id", "text", "lang", "source"))
    counted = staged(counted.select("doc_id", "lang", "source", *counts, F.expr(failed).alias("base_failed")), "counts")

    cell, language = (
        F.to_json(F.struct(*names), {"ignoreNullFields": "false"}) for names in (["lang", "source"], ["lang"])
    )
    features = [F.expr(e).alias(name) for name, (e, _) in FEATURES.items()]
    judged = counted.where("not base_failed")
    rows = judged.select("doc_id", *counts, "base_failed", cell.alias("cell"), language.alias("language"), *features)
    rows = staged(rows, "features")
    # Each row counts in its cell and in its language.
    members = rows.select(F.explode(F.array("cell", "language")).alias("cell"), *FEATURES)
    estimates = _drawn_to_language(_robust_estimates(members), rows.select("cell", "language").distinct())
    measured = rows.join(estimates.alias("e"), "cell").select(
        "doc_id", *counts, "base_failed", _distance().alias("distance")
    )
    failures = counted.where("base_failed").select("doc_id", *counts, "base_failed", F.lit(None).cast("double"))
    return measured.union(failures).withColumn("kept", F.expr(f"not base_failed and distance <= {MAX_DISTANCE}"))


def drop_poor_documents(documents: DataFrame) -> DataFrame:
    """``documents`` without those that the quality rules reject.

    If any row of a repeated doc_id is rejected, all of them go. Rows without
    doc_id stay.
    """
    rejected = quality_verdicts(documents).where("not kept").select("doc_id").distinct()
    return documents.join(rejected, "doc_id", "left_anti").select(documents.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the whole ``documents`` table."""
    return quality_verdicts(table(spark, folder, "documents"))
