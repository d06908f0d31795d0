"""Quality rules whose limits come from the corpus, by language and source.

Each document gets counts of what marks bad text: signs, repeated lines and
repeated phrases, very short or long words. Quantile sketches of these measures
are built for each language and source and merged for each language. A
document is dropped where a measure lies far outside the usual range of its own
group, so a source of tables or code is held to its own habits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontracts.sources.tables import TableFolder, new_work_dir

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_GROUP = ["lang", "source"]
#: Each measure of a document, and the least distance between quartiles that its limits assume.
MEASURES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", 0.01),
    "line_share": ("n_dup_lines / greatest(n_lines, 1)", 0.1),
    "repeat_share": ("n_repeat_words / greatest(n_words, 1)", 0.08),
    "word_length": ("word_chars / greatest(n_words, 1)", 0.3),
}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def text_counts(docs: DataFrame) -> DataFrame:
    """The documents with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words in place of the text.

    Words stand between ASCII white space. A line counts where it holds a word,
    and as a duplicate where an earlier line of the text equals it. A word
    counts as repeated where it lies in a window of three words that the text
    holds more than once. Null texts count as empty. Columns of these names that
    the documents already have give way to the counts.
    """
    text = F.coalesce("text", F.lit(""))
    plain = text
    for symbol in _SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    split = docs.select(
        *[c for c in docs.columns if c not in ("text", *COUNTS)],
        F.array_remove(F.split(text, _SPACE), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        (F.length(text) - F.length(plain)).cast("long").alias("n_symbols"))
    counted = split.select(
        "*", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""if(size(_words) < 4, array(), transform(sequence(0, size(_words) - 3),
            i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])))""").alias("_windows"))
    return counted.select(
        "*", F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), F.lit(0))
        .otherwise(_covered(_repeated("_windows"))).cast("long").alias("n_repeat_words"),
    ).drop("_words", "_lines", "_windows")


def _repeated(windows: str) -> Column:
    """Places, ascending, of the windows that occur more than once."""
    ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    # Sorted, equal windows are neighbours.
    return F.transform(
        F.array(ordered), lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: ((k > 0) & (F.get(s, k - 1).w == x.w)) | F.coalesce(F.get(s, k + 1).w == x.w, F.lit(False))),
            lambda x: x.i)))[0]


def _covered(places: Column) -> Column:
    """How many words lie in the three-word windows that start at these places."""
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    return F.aggregate(
        places, start,
        lambda acc, p: F.struct((acc.n + F.least(F.lit(3), p - acc.last)).alias("n"), p.alias("last")),
        lambda acc: acc.n)


def group_limits(counts: DataFrame, fence: float = 5.0, least_rows: int = 200) -> DataFrame:
    """Lowest and highest usual value of each measure, for each language and source.

    The limits lie `fence` times the distance between the quartiles outside of
    them. A group of under `least_rows` documents takes the limits of its
    language. Null languages and sources are groups of their own.
    """
    with_words = counts.where("n_words > 0")
    own = with_words.groupBy(*_GROUP).agg(
        F.count("*").alias("n"),
        *(F.expr(f"kll_sketch_agg_double(cast({value} as double))").alias(m) for m, (value, _) in MEASURES.items()))
    whole = own.groupBy("lang").agg(*(F.expr(f"kll_merge_agg_double({m})").alias(f"all_{m}") for m in MEASURES))
    joined = own.alias("own").join(whole.alias("whole"), F.expr("own.lang <=> whole.lang"))
    quartiles = joined.select("own.lang", "own.source", *(
        F.expr(f"""kll_sketch_get_quantile_double(if(n < {least_rows}, all_{m}, {m}),
            array(0.25D, 0.75D))""").alias(m) for m in MEASURES))
    return quartiles.select(*_GROUP, *(
        F.struct((F.col(m)[0] - reach).alias("low"), (F.col(m)[1] + reach).alias("high")).alias(f"{m}_limits")
        for m, (_, least) in MEASURES.items()
        for reach in [fence * F.greatest(F.col(m)[1] - F.col(m)[0], F.lit(least))]))


def judged(counts: DataFrame, limits: DataFrame) -> DataFrame:
    """The counts with `unusual`: the names of the measures outside their group's limits."""
    known = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                          *(f"{m}_limits" for m in MEASURES))
    outside = [F.when(~F.expr(value).between(F.col(f"{m}_limits.low"), F.col(f"{m}_limits.high")), F.lit(m))
               for m, (value, _) in MEASURES.items()]
    return counts.join(known, F.expr("lang <=> _lang and source <=> _source"), "left").select(
        *counts.columns, F.array_compact(F.array(*outside)).alias("unusual"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document: fixed base rules first, then its own group's limits.

    A text of under 50 words, or one of which over half lies in repeated
    phrases, fails whatever its group is like.
    """
    docs = TableFolder(spark, folder).table("documents")
    work = new_work_dir(spark, "quality-rules")
    text_counts(docs.select("doc_id", "text", *_GROUP)).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    # Written, so that the join with the documents knows how small this side is.
    group_limits(counts).write.parquet(f"{work}/limits")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return judged(counts, spark.read.parquet(f"{work}/limits")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.size("unusual") == 0)).alias("kept"), "unusual")
