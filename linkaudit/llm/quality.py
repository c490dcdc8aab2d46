"""Quality rules whose limits adapt to each language and source.

Fixed cut-offs punish whole sources: code has many signs, forums repeat
themselves.  Here every document is measured, each measure is summarised per
language and source in a mergeable quantile sketch (KLL), and a document is
rejected when a measure lies far outside the usual range of its own group.

A source that is mostly junk would find junk usual, and one with a few rows has
no usual range.  The sketches are therefore merged into those of each language
and of the whole corpus: a group may be stricter than these, never laxer.  Text
of another kind than nearly all the rest, such as a little code among prose, is
best judged as a corpus of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkaudit.operators.joins import checked_broadcast, join_groups
from linkaudit.session import cut_lineage

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Measures of a document that only speak against it when high.
MEASURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}
# A limit is the median plus this many times the distance from the lower quartile to it, which junk in up to half of the rows does not move, ...
REACH = 12.0
# ... and at least this far above the median, so that a group without spread rejects nobody for a trifle.  For shares this
# decides where most documents have none; for the length of words it is a part of the group's own median.
MARGIN = {"symbol_share": 0.05, "dup_line_share": 0.5, "repeat_share": 0.15}
LONGER_WORDS = 0.2
# Languages differ in these by nature, so all rows together don't bound the widest groups.
BY_LANGUAGE = ("word_length",)
# Groups of fewer rows have no limits of their own: their quartiles would be those of a few documents.
LEAST_ROWS = 50


def _positions_covered(starts: Column) -> Column:
    """How many words the windows at the sorted positions ``starts`` cover together."""
    first = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
    step = lambda done, at: F.struct(
        at.alias("last"), (done["total"] + F.least(F.lit(WINDOW), at - done["last"])).alias("total")
    )
    return F.aggregate(starts, first, step, lambda done: done["total"].cast("long"))


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the base measures of every text.

    Words are runs without ASCII white space.  ``n_words``; ``word_chars``,
    their code points; ``n_symbols``, characters of ``#*$%&|<>``; ``n_lines``
    and ``n_dup_lines``, lines with a word, and those equal to an earlier one;
    ``n_repeat_words``, words inside five-word windows that occur twice or more.
    A null text has none of them.  Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = df.withColumn("_words", F.array_remove(F.split(whole, BLANKS), "")).withColumn(
        "_lines", F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    )
    grams = words.withColumn("n_words", F.size("_words").cast("long")).withColumn(
        "_grams",
        F.when(
            F.size("_words") > WINDOW,
            F.transform(
                F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))
            ),
        ),
    )
    measured = grams.withColumns(
        {
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            # Only texts with a repeated window need its positions.
            "_sorted": F.when(
                F.size("_grams") > F.size(F.array_distinct("_grams")),
                F.array_sort(F.transform("_grams", lambda gram, i: F.struct(gram.alias("gram"), i.alias("at")))),
            ),
        }
    )
    here = F.col("_sorted")
    repeated = F.filter(
        here,
        lambda x, j: (x["gram"] == F.get(here, j - 1)["gram"]).eqNullSafe(True)
        | (x["gram"] == F.get(here, j + 1)["gram"]).eqNullSafe(True),
    )
    covered = _positions_covered(F.sort_array(F.transform(repeated, lambda x: x["at"])))
    return measured.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop(
        "_words", "_lines", "_grams", "_sorted"
    )


def thresholds(measured: DataFrame, groups: list[str], least_rows: int = LEAST_ROWS) -> DataFrame:
    """One row per group with the highest accepted value of each measure.

    ``groups`` go from wide to narrow.  A group's limits are the lowest among
    its own and those of the wider groups around it, up to all rows together
    (for the length of words, up to the first of ``groups``);
    groups of fewer than ``least_rows`` rows only have the wider ones.  Sketches are built
    per task and merged, so a source of any size is summarised without
    gathering it; wider groups merge the sketches of the narrow ones.
    """
    shares = measured.withColumns({name: F.expr(value) for name, value in MEASURES.items()})
    sketched = shares.groupBy(*groups).agg(*(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    sketches = cut_lineage(sketched, "sketches")
    at = lambda m, q: F.kll_sketch_get_quantile_double(m, F.lit(q))
    least = lambda m: F.lit(MARGIN[m]) if m in MARGIN else LONGER_WORDS * at(m, 0.5)
    above = lambda m: F.greatest(least(m), REACH * (at(m, 0.5) - at(m, 0.25)))

    def own_limits(keys: list[str]) -> DataFrame:
        merged = sketches.groupBy(*keys).agg(*(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))
        rows = F.kll_sketch_get_n_double(next(iter(MEASURES))).alias("_rows")
        return merged.select(*keys, rows, *((at(m, 0.5) + above(m)).alias(f"max_{m}") for m in MEASURES))

    limits = own_limits([]).drop("_rows")
    for depth in range(1, len(groups) + 1):
        wider = limits.withColumnsRenamed({f"max_{m}": f"_max_{m}" for m in MEASURES})
        own = own_limits(groups[:depth])
        both = join_groups(own, wider, groups[: depth - 1]) if depth > 1 else own.crossJoin(wider)
        bounded = lambda m: F.col(f"max_{m}") if depth == 1 and m in BY_LANGUAGE else F.least(f"max_{m}", f"_max_{m}")
        lowest = lambda m: F.when(F.col("_rows") < least_rows, F.col(f"_max_{m}")).otherwise(bounded(m))
        limits = both.select(*groups[:depth], *(lowest(m).alias(f"max_{m}") for m in MEASURES))
    return limits


def judge(measured: DataFrame, groups: tuple[str, ...] = ("lang", "source"), least_rows: int = LEAST_ROWS) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the rows of ``measure``.

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated
    windows.  ``kept``: not base_failed, and no measure above its group's limit.
    Rows that fail the base rules do not shape the limits.  ``groups`` go from
    wide to narrow; a null language or source is a group of its own.  Repeated
    rows are judged alike, an empty table gives an empty table, and columns of
    the names added are replaced.  The measures are stored first: they are read
    twice, and a filter on the verdict must not be pushed into their formulas.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = cut_lineage(measured, "measures").withColumn("base_failed", failed)
    limits = thresholds(rows.where(~F.col("base_failed")), list(groups), least_rows).withColumnsRenamed({g: f"_{g}" for g in groups})
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups]
    joined = rows.join(checked_broadcast(limits), same, "left")
    usual = F.lit(True)
    for name, value in MEASURES.items():
        usual = usual & (F.expr(value) <= F.col(f"max_{name}"))
    kept = ~F.col("base_failed") & F.coalesce(usual, F.lit(True))
    return joined.withColumn("kept", kept).drop(*limits.columns)
