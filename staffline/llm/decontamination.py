"""Finding benchmark passages in documents with SimHash fingerprints.

A window as long as a benchmark item is fingerprinted wherever a document shares a
run of words with an item. Fingerprints are cut into one block more than the bits in
which they may differ, so that all pairs within that radius agree on a whole block
and meet in an ordinary join. Pairs within the radius are then compared exactly.
Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.common import stored

WIDTH = 5  # words in a shingle
RADIUS = 19  # bits in which fingerprints of similar passages may differ
BITS = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, worked out once however often the body's lambdas use it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(word_list: Column, step: int = 1) -> Column:
    """Hashes of every ``step``-th run of five words; of all words if there are fewer."""
    def hashes(w: Column) -> Column:
        last = F.greatest(F.size(w) - WIDTH, F.lit(0))
        runs = F.transform(F.sequence(F.lit(0), last, F.lit(step)), lambda i: F.xxhash64(F.slice(w, i + 1, WIDTH)))
        return F.when(F.size(w) > 0, runs).otherwise(F.array().cast("array<bigint>"))
    return let(word_list, hashes)


def weighted(hashes: Column) -> Column:
    """Shingles numbered by occurrence: set overlaps then weigh each by its count."""
    return let(hashes, lambda all: F.transform(all, lambda h, i: F.xxhash64(
        h, F.size(F.filter(F.slice(all, F.lit(1), i + 1), lambda x: x == h)))))


def fingerprint(features: Column) -> Column:
    """SimHash: each bit is set if most features have it set."""
    def bits(all: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda b: F.aggregate(
            all, F.lit(0), lambda total, h: total + F.when(F.getbit(h, b) == 1, 1).otherwise(-1)))
    return F.aggregate(let(features, bits), F.lit(0).cast("long"), lambda value, total: F.shiftleft(value, 1).bitwiseOR(
        F.when(total > 0, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))))


def blocks(value: Column) -> Column:
    """The fingerprint's bits in ``RADIUS + 1`` numbered blocks."""
    cuts = [i * BITS // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(value, low).bitwiseAND(
        F.lit((1 << (high - low)) - 1).cast("long")).alias("bits")) for i, (low, high) in enumerate(zip(cuts, cuts[1:]))))


def grid_step(sizes: list[int], percent: int) -> int:
    """How far apart a document's runs may be looked up without missing a passage.

    A window with the wanted similarity to an item of ``n`` shingles shares all but
    a few of them, so some run on the grid is shared if the grid has more than those.
    """
    def covers(step: int) -> bool:
        return all(n // step > n - 2 * n * percent / (100 + percent) for n in sizes)
    return max((step for step in range(1, 9) if covers(step)), default=1)


def contaminated_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          item_col: str = "item_id", item_text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per document and benchmark item that it contains: ``similarity``
    (weighted Jaccard over five-word shingles, ``percent`` or more), the word where
    the best passage starts (from 0), its number of words and the fingerprints' distance.

    Case and punctuation don't count. Null texts and texts without words contain
    nothing and are contained in nothing. An item of fewer than five words is found
    only where it is the whole document. Rows with a null id are left out, since
    nothing could be done about them; repeated rows give one result. Other columns of
    both tables are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    items = stored(items.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("words"))
                   .where("item is not null and size(words) > 0")
                   .withColumn("hashes", shingles(F.col("words")))
                   .withColumn("features", weighted(F.col("hashes")))
                   .select("item", F.size("words").alias("length"), "hashes", "features",
                           fingerprint(F.col("features")).alias("print")), "benchmark")
    step = grid_step([r[0] for r in items.select(F.size("hashes")).distinct().collect()], percent)

    runs = (docs.select("id", F.posexplode(shingles(words(F.col("text")), step)).alias("at", "hash"))
            .withColumn("at", F.col("at") * step))
    known = items.select("length", F.posexplode("hashes").alias("place", "hash")).distinct()
    windows = stored(runs.join(known, "hash").select("id", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"),
                                                     "length").distinct()
                     .groupBy("id").agg(F.collect_set(F.struct("start", "length")).alias("windows")), "windows")

    passages = (docs.join(windows.hint("merge"), "id").select("id", words(F.col("text")).alias("words"), "windows")
                .select("id", "words", F.explode("windows").alias("window"))
                .select("id", "window.start", "window.length",
                        weighted(shingles(F.slice("words", F.col("window.start") + 1, F.col("window.length")))).alias("seen")))
    passages = passages.withColumn("seen_print", fingerprint(F.col("seen")))
    passages = passages.select("*", F.explode(blocks(F.col("seen_print"))).alias("part"))
    wanted = items.select("*", F.explode(blocks(F.col("print"))).alias("part"))
    distance = F.bit_count(F.col("print").bitwiseXOR(F.col("seen_print")))
    common, every = F.size(F.array_intersect("seen", "features")), F.size(F.array_union("seen", "features"))
    return (passages.join(wanted, ["length", "part"]).withColumn("distance", distance).where(F.col("distance") <= RADIUS)
            .withColumn("similarity", common / every).where(100 * common >= percent * every)
            .groupBy("id", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("early"), "length", "distance")).alias("best"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.similarity",
                    (-F.col("best.early")).alias("start_word"), F.col("best.length").alias("n_words"), "best.distance"))
