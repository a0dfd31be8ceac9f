"""Benchmark items inside training documents, by MinHash containment search.

Documents and items are sets of five-word shingles.  A short item inside a long document
has almost no overlap in proportion to both, so what counts is the share of the item's own
shingles.  An item's MinHash signature is its smallest shingle hashes.  Items are
partitioned by size, and a partition's signatures are one longer than the number of
shingles that its largest item may miss: a document that holds enough of an item then
holds a value of its signature, whatever the document's length, and none is overlooked.
Candidates are confirmed by counting the item's shingles in the document.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 5
NOT_WORD = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), lambda w: w != "")


def _shingles(rows: DataFrame, key: str, text: str, shorter: tuple[int, ...] = ()) -> DataFrame:
    """``key`` and ``shingle`` (hash) for each place where a shingle starts; a shorter text is one shingle.

    Shingles of the lengths ``shorter`` are given too.
    """
    words = rows.select(key, _words(F.col(text)).alias("words")).where(F.size("words") > 0)
    ahead = [F.slice("words", k + 1, F.size("words")).alias(f"w{k}") for k in range(WIDTH)]
    starts = words.select(key, F.size("words").alias("n"), F.posexplode(F.arrays_zip(*ahead)).alias("at", "w"))
    hashed = lambda width: F.xxhash64(*(f"w.w{k}" for k in range(width)))
    fits = lambda width: F.col("at") <= F.col("n") - width
    whole = fits(WIDTH) | (F.col("at") == 0)
    if not shorter:
        return starts.where(whole).select(key, hashed(WIDTH).alias("shingle"))
    found = F.array(F.when(whole, hashed(WIDTH)), *(F.when(fits(width), hashed(width)) for width in shorter))
    return starts.select(key, F.explode(F.array_compact(found)).alias("shingle"))


def contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text",
                 item_column: str = "item_id", item_text: str = "text", share: float = 0.8) -> DataFrame:
    """Document and item pairs where the document holds at least ``share`` of the item's shingles.

    Returns ``id_column``, ``item_column``, ``n_shared``, ``n_shingles`` and ``containment``.
    An item of fewer than five words is one shingle of its length, wherever it stands in a
    document.  Texts without words match nothing, as do null ids.  Rows that share an id count
    as one text.
    """
    known = items.select(F.col(item_column).alias("item"), F.col(item_text).alias("body")).where("item is not null")
    lengths = known.select(F.size(_words(F.col("body"))).alias("n")).where(F.col("n").between(1, WIDTH - 1)).distinct()
    short = tuple(sorted(r["n"] for r in lengths.collect()))  # four at most
    listed = _shingles(known, "item", "body").distinct()
    sizes = listed.groupBy("item").agg(F.count("*").alias("n_shingles"), F.sort_array(F.collect_set("shingle")).alias("all"))
    # Items of 2^k to 2^(k+1) - 1 shingles are one partition.
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1
    length = (F.floor(largest * (1 - share) + 1e-9) + 1).cast("int")
    signatures = sizes.select("item", F.explode(F.slice("all", 1, length)).alias("shingle"))
    found = _shingles(docs.select(F.col(id_column).alias("id"), F.col(text).alias("body")), "id", "body", short)
    candidates = found.join(signatures, "shingle").select("id", "item").dropna().distinct()
    wanted = candidates.join(sizes.select("item", F.explode("all").alias("shingle")), "item")
    again = docs.select(F.col(id_column).alias("id"), F.col(text).alias("body")).join(
        candidates.select("id").distinct(), "id", "left_semi")
    held = _shingles(again, "id", "body", short).distinct()
    shared = wanted.join(held, ["id", "shingle"]).groupBy("id", "item").agg(F.count("*").alias("n_shared"))
    part = F.col("n_shared") / F.col("n_shingles")
    return shared.join(sizes.select("item", "n_shingles"), "item").where(part >= share - 1e-9).select(
        F.col("id").alias(id_column), F.col("item").alias(item_column), "n_shared", "n_shingles", part.alias("containment"))


def clean_documents(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text", **columns) -> DataFrame:
    """The documents that hold no item; rows with a null id stay."""
    found = contaminated(docs, items, id_column, text, **columns).select(id_column).distinct()
    return docs.join(found, id_column, "left_anti").select(*docs.columns)
