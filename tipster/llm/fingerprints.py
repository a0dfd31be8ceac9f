"""SimHash fingerprints of documents, and the search for close ones.

A document's terms are its pairs of neighbouring lower-case words.  Each term
hash votes on 128 signed bits with the term's weight (1 to 3 by its letters: long
terms are rare and say more than short ones), and a bit is set if the votes for
it outweigh those against.  The share of differing bits estimates the angle
between two documents' term vectors.

Everything here is DataFrame expressions.  Votes are counted in lanes of longs:
runs of 40 terms in 8-bit lanes (16 sums for all 128 bits), then the runs of a
text in 32-bit lanes.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipster.llm.ordering import order_key, range_count, range_number, split_points

BITS = 128
MAX_WEIGHT = 3
RUN = 40  # terms summed in 8-bit lanes: 40 * MAX_WEIGHT fits in 7 bits
BLOCKS = 8
BLOCK_BITS = BITS // BLOCKS
SPACE = r"[\x20\x09-\x0D]+"
BYTE_LANES = 0x0101010101010101
BYTES_OF_LANES = 0x000000FF000000FF
LANE = 0xFFFFFFFF


def _majority(lanes: list[Column], total: Column) -> Column:
    """The long whose bits k and k + 32 say whether lane k's halves outweigh."""
    set_bits = []
    for k, lane in enumerate(lanes):
        low, high = lane.bitwiseAND(F.lit(LANE)), F.shiftrightunsigned(lane, 32)
        set_bits.append(F.when(low * 2 > total, F.lit(1 << k)).otherwise(F.lit(0)))
        top = (1 << (k + 32)) - (1 << 64 if k == 31 else 0)
        set_bits.append(F.when(high * 2 > total, F.lit(top)).otherwise(F.lit(0)))
    return reduce(lambda a, b: a.bitwiseOR(b), [b.cast("long") for b in set_bits])


def fingerprints(df: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys``, ``fp_high`` and ``fp_low`` (long): one row for each distinct key.

    Null and blank texts have no terms and the fingerprint zero.  Rows that share
    a key are taken as parts of one text.
    """
    words = df.select(*keys, F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SPACE).alias("words"))
    after = F.slice("words", 2, F.size("words"))
    pairs = F.arrays_zip(F.col("words").alias("a"), after.alias("b"))
    terms = words.select(*keys, F.posexplode_outer(pairs).alias("at", "term")).select(*keys, "at", "term.*")
    letters = F.length("a") + F.coalesce(F.length("b"), F.lit(0))
    hashed = terms.select(*keys, F.floor(F.col("at") / RUN).alias("run"), F.xxhash64("a", "b").alias("h0"),
                          F.least(F.lit(1) + F.floor(letters / 6), F.lit(MAX_WEIGHT)).cast("long").alias("weight"))
    hashed = hashed.select("*", F.xxhash64("h0").alias("h1"))
    votes = [F.sum(F.col("weight") * F.shiftrightunsigned(h, k).bitwiseAND(F.lit(BYTE_LANES))).alias(f"{h}_{k}")
             for h in ("h0", "h1") for k in range(8)]
    runs = hashed.groupBy(*keys, "run").agg(F.sum("weight").alias("weight"), *votes)
    wide = [F.sum(F.shiftrightunsigned(f"{h}_{k}", 8 * i).bitwiseAND(F.lit(BYTES_OF_LANES))).alias(f"{h}_{8 * i + k}")
            for h in ("h0", "h1") for i in range(4) for k in range(8)]
    summed = runs.groupBy(*keys).agg(F.sum("weight").alias("total"), *wide)
    high, low = ([F.col(f"{h}_{k}") for k in range(32)] for h in ("h0", "h1"))
    return summed.select(*keys, _majority(high, F.col("total")).alias("fp_high"),
                         _majority(low, F.col("total")).alias("fp_low"))


def differing_bits(a: str, b: str) -> Column:
    """Bits in which the fingerprints with these column prefixes differ."""
    return sum((F.bit_count(F.col(f"{a}_{half}").bitwiseXOR(F.col(f"{b}_{half}"))) for half in ("high", "low")),
               F.lit(0))


def likeness(a: str, b: str) -> Column:
    """Estimated cosine of two documents' term vectors, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(differing_bits(a, b) * F.lit(3.141592653589793 / BITS)))


def as_text(prefix: str) -> Column:
    """The fingerprint as 32 lower-case hex digits."""
    return F.concat(*(F.lpad(F.lower(F.hex(f"{prefix}_{half}")), 16, "0") for half in ("high", "low")))


def _blocks(prefix: str) -> list[Column]:
    each = BLOCKS // 2
    return [F.shiftrightunsigned(f"{prefix}_{half}", BLOCK_BITS * i).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
            for half in ("high", "low") for i in range(each)]


def _table_keys(prefix: str, agreeing: int) -> Column:
    """One key for each permuted table: the blocks that it puts first, and their content."""
    blocks = _blocks(prefix)
    rows = [F.struct(F.lit(sum(1 << i for i in chosen)).alias("table"),
                     F.xxhash64(*(blocks[i] for i in chosen)).alias("content"))
            for chosen in combinations(range(BLOCKS), agreeing)]
    return F.explode(F.array(*rows))


def near_fingerprints(queries: DataFrame, corpus: DataFrame, radius: int = 6) -> DataFrame:
    """All (query, match) pairs of distinct fingerprints within ``radius`` bits.

    Both inputs have ``fp_high`` and ``fp_low``; the result has ``query_high``,
    ``query_low``, ``match_high``, ``match_low`` and ``distance``.  Fingerprints
    are cut into 8 blocks.  Two that differ in at most ``radius`` bits agree in at
    least 8 - ``radius`` whole blocks, so one table for each choice of that many
    blocks finds every pair.  A pair is kept in the first table that can find it.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be from 0 to {BLOCKS - 1}")
    agreeing = BLOCKS - radius

    def tables(df: DataFrame, name: str) -> DataFrame:
        named = df.select(F.col("fp_high").alias(f"{name}_high"), F.col("fp_low").alias(f"{name}_low")).distinct()
        return named.select("*", _table_keys(name, agreeing).alias("key")).select(f"{name}_high", f"{name}_low", "key.*")

    pairs = tables(queries, "query").join(tables(corpus, "match"), ["table", "content"])
    same = sum((F.when(a == b, F.lit(1 << i)).otherwise(F.lit(0))
                for i, (a, b) in enumerate(zip(_blocks("query"), _blocks("match")))), F.lit(0))
    left, first = same, F.lit(0)
    pairs = pairs.select("*", differing_bits("query", "match").alias("distance"), left.alias("left"), first.alias("first"))
    pairs = pairs.where(F.col("distance") <= radius)
    for _ in range(agreeing):  # moves the lowest agreeing block from left to first
        lowest = F.col("left").bitwiseAND(-F.col("left"))
        pairs = pairs.withColumns({"first": F.col("first").bitwiseOR(lowest), "left": F.col("left").bitwiseXOR(lowest)})
    return pairs.where("first = table").select("query_high", "query_low", "match_high", "match_low", "distance")


def near_counts(queries: DataFrame, corpus: DataFrame, radius: int = 6) -> DataFrame:
    """``fp_high``, ``fp_low`` and ``n_within`` for each distinct query fingerprint: corpus rows at most ``radius`` bits away.

    Equal fingerprints are searched once and counted as often as they occur.
    """
    rows = corpus.groupBy(F.col("fp_high").alias("match_high"), F.col("fp_low").alias("match_low")).agg(F.count("*").alias("rows"))
    found = near_fingerprints(queries, corpus, radius).join(rows, ["match_high", "match_low"])
    return found.groupBy(F.col("query_high").alias("fp_high"), F.col("query_low").alias("fp_low")).agg(
        F.sum("rows").alias("n_within"))


def with_next_text(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Each document beside the text of the next one in descending id order.

    Gives ``part``, ``place`` (together a key of the row), ``id``, ``text`` and
    ``next_text``; after the last document comes the first.  Null texts are empty,
    null ids come last, and rows with equal ids follow each other by text.  The
    first row of each id range also goes to the range before it, as a guest that
    lends its text, so the rows are shuffled once.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), order_key(id_column).alias("key"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    keys = rows.select("key")
    points = split_points(keys, "key", range_count(docs))
    part = range_number("key", points)
    tops = [r["top"] for r in keys.groupBy(part.alias("part")).agg(F.max("key").alias("top")).orderBy("part").collect()]
    numbers = [sum(p < top for p in points) for top in tops]
    hosts = numbers[1:] + numbers[:1]
    lent = F.array(*(F.struct(F.lit(top).alias("top"), F.lit(host).alias("host")) for top, host in zip(tops, hosts)))
    guest_at = F.filter(lent, lambda x: x["top"] == F.col("key"))["host"] if tops else F.array().cast("array<int>")
    seats = F.concat(F.array(F.struct(part.alias("part"), F.lit(False).alias("guest"))),
                     F.transform(guest_at, lambda h: F.struct(h.alias("part"), F.lit(True).alias("guest"))))
    seated = rows.select("id", "key", "text", F.explode(seats).alias("seat")).select("id", "key", "text", "seat.*")
    order = Window.partitionBy("part").orderBy("guest", F.desc("key"), "text")
    return (seated.select("*", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next_text"))
            .drop("key"))


def fingerprint_edits(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints respond to edits: each document against a half-replaced copy and its neighbour.

    In the edited copy the last half of the characters gives way to the start of
    the next document (in descending id order, the first follows the last).
    Returns ``id_column``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  Null texts count as
    empty; repeated rows each give a row; an empty table gives none.
    """
    rows = with_next_text(docs, id_column, text)
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    # Every use of the rows reads the same columns, so that Spark shuffles them once.
    versions = rows.select("part", "place", "id", F.explode(F.array(
        F.struct(F.lit(0).alias("version"), F.col("text").alias("body")),
        F.struct(F.lit(1).alias("version"), edited.alias("body")))).alias("v")).select("part", "place", "id", "v.*")
    made = fingerprints(versions, ["part", "place", "id", "version"], "body")
    pick = lambda v, half: F.max(F.when(F.col("version") == v, F.col(f"fp_{half}")))
    both = made.groupBy("part", "place", "id").agg(*(pick(v, h).alias(f"{n}_{h}") for v, n in ((0, "own"), (1, "edited"))
                                               for h in ("high", "low")))
    order = Window.partitionBy("part").orderBy("place")
    both = both.select("*", *(F.lead(f"own_{h}").over(order).alias(f"next_{h}") for h in ("high", "low")))
    facts = rows.where("not guest").select("part", "place", F.col("id").alias(id_column), size.cast("long").alias("n_chars"),
                                           F.sha2(edited.cast("binary"), 256).alias("edited_sha256"))
    return facts.join(both.drop("id"), ["part", "place"]).select(
        id_column, "n_chars", "edited_sha256", as_text("own").alias("fingerprint"),
        as_text("edited").alias("edited_fingerprint"), likeness("own", "edited").alias("near_edited"),
        likeness("own", "next").alias("near_next"), F.col("own_high").alias("fp_high"), F.col("own_low").alias("fp_low"))
