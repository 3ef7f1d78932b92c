"""Mixing the sources of a corpus to target weights.

The words of each source are packed into blocks of fixed length.  The output
consists of shards of slots.  Each source gets as many slots of the whole output as
its target asks for, dealt over the shards by one pseudorandom permutation.  A shard's
counts of sources are therefore random draws by the target weights, of which all shards
together meet every target.  The slots of a source run through its blocks in
pseudorandom order, again in another pass where a source is taken more than once,
and blocks join the slots by their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.ordering import running_totals
from quayside.llm.storage import saved
from quayside.llm.text import SPACES, WORD, count_words

BLOCK_WORDS = 256
SHARD_SLOTS = 65_536
#: Slots are made in pieces of this length, which spread over the tasks.
PIECE_SLOTS = 16_384
#: A source is taken at most so many times over.
REPEATS = 3
#: Swaps of the pseudorandom order; each lets half of the blocks change place.
ROUNDS = 16


def source_targets(sizes: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Words to take per source, from ``source, size`` rows of any number.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on and
    share the words of all sources by weight.  No source gives more than
    ``repeats`` times its own words; what it can't give goes to the others by
    weight.  Adds ``source_id``, the place in that order.
    """
    every = Window.partitionBy(F.lit(0))
    fullest = every.orderBy(F.col("most") / F.col("weight"), "source_id")
    earlier = fullest.rowsBetween(Window.unboundedPreceding, -1)

    def left(column: str) -> Column:
        return F.sum(column).over(every) - F.coalesce(F.sum(column).over(earlier), F.lit(0))

    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return (sources
            .withColumn("source_id", F.row_number().over(every.orderBy(F.asc_nulls_last("source"))))
            .withColumn("weight", (F.col("source_id") - 1) % 3 + 1)
            .withColumn("most", repeats * F.col("source_size"))
            .withColumn("total", F.sum("source_size").over(every))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(earlier), F.lit(0))) / left("weight"))
            .withColumn("target", F.least(F.max("level").over(every) * F.col("weight"), F.col("most")).cast("double"))
            .select("source", "source_id", "source_size", "target"))


def _shuffled(place: Column, size: Column, seed: Column) -> Column:
    """A pseudorandom permutation of the numbers below ``size``, by ``seed``.

    Each round pairs every number with its mirror image around a random centre
    and swaps half of the pairs.
    """
    def swap(x: Column, round_: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(seed, round_), size) - x, size)
        return F.when(F.getbit(F.xxhash64(seed, round_, F.greatest(x, mirror)), F.lit(7)) == 1, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), place, swap)


def slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``source_id, block, shard, place`` for every slot of the mix; ``place`` orders all slots."""
    every = Window.partitionBy(F.lit(0))
    earlier = every.orderBy("source_id").rowsBetween(Window.unboundedPreceding, -1)
    counts = (targets.where("source_size > 0")
              .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
              .withColumn("count", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
              .where("count > 0")
              .withColumn("all_slots", F.sum("count").over(every))
              .withColumn("first", F.coalesce(F.sum("count").over(earlier), F.lit(0))))
    total = counts.agg(F.max("all_slots")).first()[0] or 0
    # Small mixes use up to 256 tasks, large ones a task for each million of slots.
    tasks = max(min(total // PIECE_SLOTS + 1, 256), total >> 20)
    last = F.least(F.col("start") + PIECE_SLOTS, F.col("count")) - 1
    return (counts.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1, F.lit(PIECE_SLOTS).cast("long"))))
            .repartition(tasks)
            .withColumn("nth", F.explode(F.sequence(F.col("start"), last)))
            .withColumn("place", _shuffled(F.col("first") + F.col("nth"), F.col("all_slots"), F.lit(-1)))
            .select("source_id", _shuffled(F.col("nth") % F.col("blocks"), F.col("blocks"), F.col("source_id")).alias("block"),
                    F.floor(F.col("place") / SHARD_SLOTS).alias("shard"), "place"))


def packed(docs: DataFrame, block_words: int = BLOCK_WORDS, with_text: bool = True) -> DataFrame:
    """The pieces of documents in each block of their source.

    ``docs`` has ``doc_id``, ``source_id``, ``row_hash`` and ``size``, the number
    of words.  Adds ``block`` and ``words``, the piece's number of words; with
    ``with_text`` also cuts ``text`` to the piece.
    """
    placed = running_totals(docs.where("size > 0"), ["source_id"], ["doc_id", "row_hash"], "size")
    first, last = F.col("before"), F.col("before") + F.col("size")
    numbers = F.sequence(F.floor(first / block_words), F.floor((last - 1) / block_words))

    def start(block: Column) -> Column:
        return F.greatest(block * block_words, first)

    def length(block: Column) -> Column:
        return F.least((block + 1) * block_words, last) - start(block)

    if not with_text:
        return (placed.withColumn("block", F.explode(numbers))
                .withColumn("words", length(F.col("block"))))
    spaced = F.regexp_extract_all("text", F.lit(f"{WORD}(?:{SPACES})?"), F.lit(0))
    pieces = F.transform(F.array(spaced), lambda all_words: F.transform(numbers, lambda block: F.struct(
        block.alias("block"), length(block).alias("words"),
        F.array_join(F.slice(all_words, (start(block) - first + 1).cast("int"), length(block).cast("int")), "").alias("text"))))[0]
    return (placed.withColumn("piece", F.explode(pieces)).drop("text", "before")
            .select("*", "piece.*").drop("piece"))


def _with_sizes(docs: DataFrame) -> DataFrame:
    return docs.drop("size", "row_hash", "source_id", "source_size", "target").withColumns(
        {"size": count_words(F.col("text")), "row_hash": F.xxhash64("text")})


def _aimed(rows: DataFrame, repeats: int) -> tuple[DataFrame, DataFrame]:
    """Sized ``rows`` with the targets of their sources, and the targets."""
    targets = saved(source_targets(rows.select("source", "size"), repeats), "targets")
    named = targets.withColumnRenamed("source", "of")
    return rows.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of"), targets


def words_taken(docs: DataFrame, block_words: int = BLOCK_WORDS, repeats: int = REPEATS) -> DataFrame:
    """Per document the words that the mix takes of it, repeats counted.

    Returns ``doc_id, size, source_size, target, taken``.  Null and empty texts
    have size 0 and give nothing.  Runs over the same rows agree, however these
    are partitioned.  Repeated rows are separate documents.
    """
    sizes = saved(_with_sizes(docs.select("doc_id", "source", "text")).drop("text"), "sizes")
    rows, targets = _aimed(sizes, repeats)
    rows = rows.drop("source")
    times = slots(targets, block_words).groupBy("source_id", "block").agg(F.count("*").alias("times"))
    taken = (packed(rows, block_words, with_text=False).join(times, ["source_id", "block"], "left")
             .groupBy("doc_id", "row_hash", "size", "source_size", "target", "source_id", "before")
             .agg(F.sum(F.col("words") * F.coalesce("times", F.lit(0))).alias("taken")))
    empty = rows.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    columns = ["doc_id", "size", "source_size", "target", "taken"]
    return taken.select(*columns).union(empty.select(*columns))


def mixed(docs: DataFrame, block_words: int = BLOCK_WORDS, repeats: int = REPEATS) -> DataFrame:
    """The mix itself: a row per document piece in a slot, with the columns of ``docs``.

    ``text`` is the piece, ``n_chars`` its length if ``docs`` has that column,
    and other columns are those of the document.
    """
    # The document's own columns travel apart, so that none can clash with those of the mix.
    own = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("document")
    rows, targets = _aimed(_with_sizes(docs.select("doc_id", "source", "text", own)), repeats)
    pieces = packed(rows, block_words).join(slots(targets, block_words), ["source_id", "block"])
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return pieces.select(*[changed[name] if name in changed else F.col("document").getField(name).alias(name)
                           for name in docs.columns])
