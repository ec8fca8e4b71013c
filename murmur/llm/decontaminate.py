"""Finding and removing passages of test items in training documents.

The items' windows of ``WINDOW`` words are hashed and sent to every task as a
hash set; each window of a document's words is looked up there, and those found
are compared word by word.  Document words are not shuffled: only the places
found, and one row for each document, leave their task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.storage import saved, table

WINDOW = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words are made of digits, letters and everything beyond ASCII.
WORD, SEPARATOR = (f"[{start}\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+" for start in ("^", ""))
# Windows, at most, that tasks hold at a time (some 200 MB); those of more items are looked up in several passes.
WINDOWS_AT_ONCE = 1_000_000


def words(text: Column) -> Column:
    """The lower-case (A-Z) words of a text; none for a null text."""
    found = F.array_remove(F.split(F.translate(text, UPPER, LOWER), SEPARATOR, -1), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is worked out once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _window_hashes(hashes: Column, length: int) -> Column:
    """For each word of a text a hash of the ``length`` words from there on; null where fewer are left."""
    # Single words are taken one by one, since a slice would go through the whole array each time.
    return F.transform(hashes, lambda h, i: F.when(i + length <= F.size(hashes), F.xxhash64(*[F.get(hashes, i + k) for k in range(length)])))


def item_windows(items: DataFrame) -> DataFrame:
    """``item_id`` and ``window``, the words of each window of ``items`` (``item_id``, ``text``).

    An item of fewer than ``WINDOW`` words is one window.
    """
    items = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    starts = items.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
    return starts.select("item_id", F.slice("words", F.col("start"), F.col("length")).alias("window")).distinct()


def _places(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """A row for each of ``docs`` with its number of words, and one for each place of a window in it."""
    # The hashes for one length follow those for another; a null comes last, for the document itself.
    hashes = _let(F.transform("words", lambda w: F.xxhash64(w)), lambda hashes: F.concat(
        *[_window_hashes(hashes, n) for n in lengths], F.array(F.lit(None).cast("long"))))
    # The outer form, as for the other one Spark adds a filter on the array's size, which hashes all words twice.
    placed = docs.withColumn("hashes", hashes).select("row", "doc_id", "words", F.posexplode_outer("hashes").alias("at", "hash"))
    n_words = F.size("words")
    itself = F.col("at") == n_words * len(lengths)
    start = F.when(~itself, F.col("at") % F.greatest(n_words, F.lit(1)))
    here = F.slice(F.array(*[F.get("words", start + k) for k in range(WINDOW)]), 1, F.size("window"))
    same = (F.col("hash") == F.col("_hash")) & (here == F.col("window"))
    met = placed.join(F.broadcast(windows.withColumnRenamed("hash", "_hash")), same, "left").where(itself | F.col("window").isNotNull())
    place = F.struct(start.alias("start"), (start + F.size("window")).alias("end"))
    return met.select("row", F.when(itself, F.col("doc_id")).alias("doc_id"), n_words.alias("n_words"), F.when(~itself, place).alias("place"), "window")


def _joined(places: Column) -> Column:
    """Sorted places as stretches that neither touch nor overlap."""
    kind = "struct<start:int,end:int>"
    start = F.struct(F.expr(f"cast(array() as array<{kind}>)").alias("done"), F.lit(None).cast(kind).alias("open"))

    def add(state: Column, place: Column) -> Column:
        last = state["open"]
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], place["end"]).alias("end"))
        return F.when(place["start"] <= last["end"], F.struct(state["done"].alias("done"), longer.alias("open"))).otherwise(
            F.struct(F.when(last.isNull(), state["done"]).otherwise(F.concat(state["done"], F.array(last))).alias("done"), place.alias("open")))

    return F.aggregate(places, start, add, lambda state: F.when(state["open"].isNull(), state["done"]).otherwise(
        F.concat(state["done"], F.array(state["open"]))))


def _passages(rows: DataFrame, items: DataFrame) -> DataFrame:
    named = saved(item_windows(items), "item-windows")
    windows = named.select("window").distinct().withColumn("hash", F.xxhash64(F.transform("window", lambda w: F.xxhash64(w))))
    sizes = windows.groupBy(F.size("window").alias("length")).count().collect()
    passes = max(1, -(-sum(r["count"] for r in sizes) // WINDOWS_AT_ONCE))
    lengths = sorted(r["length"] for r in sizes) or [WINDOW]
    rows = rows.select("row", "doc_id", words(F.col("text")).alias("words"))
    parts = [_places(rows, windows.where(F.pmod("hash", F.lit(passes)) == i), lengths) for i in range(passes)]
    places = saved(reduce(DataFrame.unionByName, parts), "places")
    none = F.lit(None)
    found = places.where("window IS NOT NULL").select("row", "window").distinct().join(named, "window").select(
        "row", none.cast(places.schema["doc_id"].dataType).alias("doc_id"), none.cast("int").alias("n_words"),
        none.cast(places.schema["place"].dataType).alias("place"), "item_id")
    every = places.drop("window").withColumn("item_id", none.cast(named.schema["item_id"].dataType)).unionByName(found)
    return every.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").cast("long").alias("n_words"),
        _joined(F.array_sort(F.collect_set("place"))).alias("passages"), F.collect_set("item_id").alias("items"))


def _numbered(docs: DataFrame) -> DataFrame:
    return docs.withColumn("row", F.monotonically_increasing_id())


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The passages of ``items`` (``item_id``, ``text``) in each of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``passages`` (structs of ``start`` and
    ``end``, word numbers from 0, end exclusive, in order and apart) and
    ``items``, the ids of the items with a window in the text.  Every row gets
    a row of its own, repeated ids included.  A null text has no words.  Items
    without an id are found but not named; those without words are in no text.
    """
    return _passages(_numbered(docs.select("doc_id", "text")), items).drop("row")


def _with_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    rows = saved(_numbered(docs.select(F.struct(*docs.columns).alias("doc"))), "documents")
    found = _passages(rows.select("row", "doc.doc_id", "doc.text"), items)
    return rows.join(found.select("row", "passages"), "row")


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` but for those that hold a passage of ``items``."""
    return _with_passages(docs, items).where(F.size("passages") == 0).select("doc.*")


def without_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with every passage of ``items`` cut out of ``text``, from its first word to its last."""
    rows = _with_passages(docs, items)
    # Gap i stands before word i, and the last gap after all words.
    rows = rows.withColumn("gaps", F.split("doc.text", WORD, -1)).withColumn("words", F.regexp_extract_all("doc.text", F.lit(WORD), F.lit(0)))

    def kept(word: Column, i: Column) -> Column:
        inside = F.exists("passages", lambda p: (p["start"] <= i) & (i < p["end"]))
        between = F.exists("passages", lambda p: (p["start"] < i) & (i < p["end"]))
        return F.concat(F.when(between, "").otherwise(F.get("gaps", i)), F.when(inside, "").otherwise(word))

    text = F.concat(F.array_join(F.transform("words", kept), ""), F.element_at("gaps", -1))
    text = F.when(F.size("passages") > 0, text).otherwise(F.col("doc.text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every stored document stands in test items, and in which."""
    found = find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "passages")
