"""Benchmark questions inside documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed slots.  Windows
of template words are joined by hash.  Where enough of them match, the values in the
slots are compared: in one place of a document, every value of the benchmark text must
stand for one value throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flipwatch.llm.tables import stored

# Up to this many benchmark windows (about 50 bytes each) are sent to every
# executor; beyond it both sides are shuffled by hash.
BROADCAST_WINDOWS = 500_000

UNITS = ("mm|cm|km|kg|mg|ml|kB|MB|GB|Hz|kW|m|g|l|s|h|min|seconds?|minutes?|hours?|days?|weeks?|months?|years?"
         "|meters?|metres?|miles?|feet|inch(?:es)?|grams?|pounds?|lit(?:er|re)s?|dollars?|euros?|cents?|percent")


def marked(text: Column) -> Column:
    """The text with slots marked as ``#num:12``, ``#unit:km`` and ``#name:Ada``.

    A name is a capitalised word after a lower-case letter or comma.  One at the
    start of a sentence may be a name or not and becomes ``#name::Ada``.
    """
    plain = F.translate(F.coalesce(text, F.lit("")), "#:", "  ")
    named = F.regexp_replace(plain, r"(\p{Lu})(?<=[\p{Ll},;] .)(\p{L}*)", "#name:$1$2")
    named = F.regexp_replace(named, r"(\p{Lu})(?<![\p{L}\p{M}\p{N}:] .|[\p{L}\p{M}\p{N}:].)", "#name::$1")
    joined = F.regexp_replace(named, r"(?<=[0-9])[.,](?=[0-9])", "")
    numbered = F.regexp_replace(joined, r"([0-9]+)", " #num:$1 ")
    measured = F.regexp_replace(numbered, rf"(#num:[0-9]+) +({UNITS})(?!\p{{L}})", "$1 #unit:$2")
    return F.when(plain.rlike("[0-9]"), measured).otherwise(named)


def value_of(word: Column) -> Column:
    """The word without the mark of its slot."""
    return F.substring_index(word, ":", -1)


def windows(texts: DataFrame, id_column: str, size: int, lengths: list[int] | None = None, hashes_only: bool = False) -> DataFrame:
    """Each run of template words of each text, for every one of ``lengths``.

    Without ``lengths``, runs have ``size`` words, and a shorter text is one run.  Returns
    the id, ``at`` (first word, from 1), ``n`` (runs of the text), ``length``, ``h`` and ``slots``
    (marked values), or only the id and ``h``.  ``h`` is a hash of the template where at
    least half of ``size`` words are no slots, else of the actual words, and ``slots`` is null.
    First words, of the run or of a sentence, count as no slots here.
    """
    lower = texts.select(id_column, F.lower(marked(F.col("text"))).alias("lower"))
    # Lower-case words and marked slots, without punctuation.
    words = lower.select(id_column, F.array_remove(F.split("lower", r"[^\p{L}\p{M}0-9#:]+"), "").alias("words"),
                         F.col("lower").rlike("#[a-z]+:[^:]").alias("filled"))
    typed = words.select(
        id_column, *[] if hashes_only else [F.transform("words", lambda w: F.when(w.startswith("#"), w).otherwise("")).alias("marks")],
        F.transform("words", lambda w: F.xxhash64(F.substring_index(w, ":", 1))).alias("t"),
        F.when(F.col("filled"), F.transform("words", lambda w: F.xxhash64(value_of(w)))).alias("v"),
        F.when(F.col("filled"), F.transform("words", lambda w: (w.startswith("#") & ~w.contains("::")).cast("int"))).alias("f"),
    ).withColumn("all", F.coalesce(F.size(F.array_remove("f", 0)), F.lit(0)))

    def runs(k):
        dense = f"({k} - all) * 2 < {size} AND ({k} - size(array_remove(slice(f, i + 1, {k} - 1), 0))) * 2 < {size} AND v IS NOT NULL"
        h = f"xxhash64(CASE WHEN {dense} THEN slice(v, i, {k}) ELSE slice(t, i, {k}) END)"
        run = h if hashes_only else f"""named_struct('at', i, 'n', size(t) - {k} + 1, 'length', {k}, 'h', {h},
            'slots', CASE WHEN NOT coalesce({dense}, false) THEN array_remove(slice(marks, i, {k}), '') END)"""
        return f"transform(CASE WHEN size(t) >= greatest({k}, 1) THEN sequence(1, size(t) - {k} + 1) ELSE array() END, i -> {run})"

    found = typed.select(id_column, F.explode(F.expr(f"concat({', '.join(map(runs, lengths or [f'least(size(t), {size})']))})")).alias("h"))
    return found if hashes_only else found.select(id_column, "h.*")


def common_openers(slots: DataFrame, texts: DataFrame) -> DataFrame:
    """One row with the sentence openers among ``slots`` that are no names.

    Those are the words that ``texts`` also have in lower case, in at least a tenth as
    many texts as capitalised.
    """
    openers = slots.select(F.explode("slots").alias("w")).where(F.col("w").contains("::")).select(value_of(F.col("w")).alias("word")).distinct()
    seen = texts.select(F.explode(F.array_distinct(F.split("text", r"[^\p{L}\p{M}]+"))).alias("w")).withColumn("word", F.lower("w"))
    lower = F.count_if(F.col("w") == F.col("word"))
    counts = seen.join(openers, "word", "left_semi").groupBy("word").agg(lower.alias("lower"), F.count(F.lit(1)).alias("n"))
    return stored(counts.where("lower > 0 AND lower * 10 >= n - lower").agg(F.collect_set("word").alias("common")), "common-words")


def places(hits: DataFrame) -> DataFrame:
    """One row per place in a document where windows of an item match, with how many of them count.

    A place is a run of hits whose distance to the item's start differs by less than half of
    the item's length, so words may be missing or added.  Where the item repeats itself, a window counts
    with the hit that most others are in line with.  All windows count if every item value
    stands for one document value.  A value that stands for itself and for others shows an edited
    copy, of which unchanged windows count.  With any other mix of values nothing does.
    """
    match = Window.partitionBy("doc", "item_id")
    gap = F.col("shift") - F.lag("shift").over(match.orderBy("shift"))
    aligned = (
        hits.withColumn("shift", F.col("at") - F.col("item_at"))
        .withColumn("support", F.count(F.lit(1)).over(Window.partitionBy("doc", "item_id", "shift")))
        .withColumn("jump", F.coalesce((gap * 2 > F.col("n") + F.col("length") - 1).cast("int"), F.lit(0)))
        .withColumn("place", F.sum("jump").over(match.orderBy("shift")))
        .groupBy("doc", "item_id", "place", "item_at")
        .agg(F.max("n").alias("n"), F.max_by(F.struct("same", "pairs"), F.struct("support", "shift")).alias("hit"))
    )
    own = F.transform(F.filter("pairs", lambda p: value_of(p["a"]) == p["b"]), lambda p: p["a"])
    replaced = F.transform(F.filter("pairs", lambda p: ~F.array_contains("own", p["a"])), lambda p: p["a"])
    one_each = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["a"])))
    return (
        aligned.groupBy("doc", "item_id", "place")
        .agg(F.max("n").alias("n"), F.count(F.lit(1)).alias("all"), F.count_if("hit.same").alias("unchanged"),
             F.array_distinct(F.flatten(F.collect_set("hit.pairs"))).alias("pairs"))
        .withColumn("own", own).withColumn("replaced", replaced)
        .withColumn("matched", F.when(one_each, F.col("all"))
                    .when(F.size("replaced") == F.size(F.array_distinct("replaced")), F.col("unchanged")).otherwise(0))
        .select("doc", "item_id", "n", "matched", (F.col("matched") <= F.col("unchanged")).alias("same_values"))
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 8, min_coverage: float = 0.25) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  A pair is returned when at least ``min_coverage`` of the item's
    windows of ``size`` template words match in one place; an item with fewer words is one
    window.  Slots may have other values only in windows with at least half of
    ``size`` other words, as a template of little else fits too many texts.
    Columns: ``doc_id``, ``item_id``, ``matched`` and ``coverage`` of the item's
    windows, and ``same_values`` (no slot was changed).  Texts without words,
    null texts and empty tables give no pairs; repeated rows give one pair.
    """
    slots = F.coalesce("slots", F.array().cast("array<string>"))
    items = benchmark.select("item_id", F.regexp_replace("text", r"^[^\p{L}\p{N}]+", "").alias("start")).distinct()
    # The first word may have a capital in one text and none in the other.
    first, rest = F.substring("start", 1, 1), F.expr("substring(start, 2)")
    items = items.select("item_id", F.explode(F.array(F.concat(F.lower(first), rest), F.concat(F.upper(first), rest))).alias("text"))
    parts = stored(windows(items, "item_id", size).distinct(), "benchmark-windows")
    lengths = sorted(r.length for r in parts.select("length").distinct().collect()) or [size]

    def meet(ours, theirs):
        return ours.join(F.broadcast(theirs) if few else theirs, "h")

    # Documents where enough windows match, whatever their slots hold.
    few = parts.count() <= BROADCAST_WINDOWS
    likely = stored(
        meet(windows(docs, "doc_id", size, lengths, hashes_only=True), parts.select("h", "item_id", "n"))
        .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("hits"), F.max("n").alias("n"))
        .where(F.col("hits") >= F.col("n") * min_coverage).select(F.col("doc_id").alias("likely_id")).distinct(),
        "likely-leaks",
    )
    texts = docs.join(likely, docs["doc_id"].eqNullSafe(likely["likely_id"]), "left_semi").select(
        F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc"), "text")

    common = common_openers(parts, docs.select("text").union(benchmark.select("text")))
    values = F.transform(slots, value_of)
    known = F.transform(slots, lambda w: F.when(w.contains("::") & F.array_contains("common", value_of(w)), value_of(w)).otherwise(w))
    free = (F.col("length") - F.size(F.filter("known", lambda w: w.startswith("#")))) * 2 >= size
    theirs = stored(
        parts.crossJoin(F.broadcast(common)).withColumn("known", known)
        .select("item_id", F.col("at").alias("item_at"), "n", "length", "h", values.alias("item_values"),
                F.when(free, F.col("known")).otherwise(values).alias("item_slots")),
        "benchmark-windows",
    )
    pairs = F.zip_with("item_slots", values, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    hits = (
        meet(windows(texts, "doc", size, lengths).select("doc", "at", "h", "slots"), theirs)
        .withColumns({"same": F.col("item_values") == values, "pairs": pairs})
        .where(F.forall("pairs", lambda p: p["a"].startswith("#") | (p["a"] == p["b"])))
        .withColumn("pairs", F.filter("pairs", lambda p: p["a"].startswith("#")))
    )
    coverage = F.col("matched") / F.col("n")
    return (
        places(hits).groupBy(F.col("doc.doc_id").alias("doc_id"), "item_id")
        .agg(F.max(F.struct("matched", coverage.alias("coverage"), "same_values")).alias("best"))
        .select("doc_id", "item_id", "best.*").where(F.col("coverage") >= min_coverage)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 8, min_coverage: float = 0.25) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    leaks = find_leaks(docs, benchmark, size, min_coverage).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["leaked_id"], "left_anti")
