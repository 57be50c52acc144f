"""Personal data in whole texts: fixed patterns, and terms that give them away.

Addresses, card and phone numbers are found by pattern. A word can disclose
one just as well: if it occurs almost only together with a certain value, whoever
reads the word learns the value. Co-occurrence over the whole corpus measures
this as pointwise mutual information between word and value, relative to the
value's own information. Words above a threshold are found too, in every
document whether it holds the value or not, and ``sanitised`` replaces them all.

Everything is built from DataFrame functions; no Python runs on the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.session import fresh_dir

# Possessive repeats and looks behind keep each pattern's leftmost matches but
# never try a long run of characters again from its middle.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
WORD = r"[^\p{L}\p{N}]+"
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
BLOCK = 8 * 4096  # bits in one of Spark's bitmaps
BLOCKS = 2048


def _luhn(digits: Column) -> Column:
    """Whether the digits pass Luhn's check: from the right, every second one is doubled."""
    place = F.sequence(F.lit(1), F.length(digits))
    digit = lambda k: F.substring(digits, -k, F.lit(1)).cast("int") * (2 - k % 2)
    return F.aggregate(place, F.lit(0), lambda total, k: total + F.when(digit(k) > 9, digit(k) - 9).otherwise(digit(k))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(numbers: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Running ``join`` (such as a sum) of an array that is not empty.

    Each step doubles how far back a place has looked, so n numbers take n log n work.
    """
    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(steps, numbers, lambda done, step: F.transform(done, lambda x, i: F.when(i >= step, join(x, F.get(done, i - step))).otherwise(x)))


def _parts(text: Column, ranges: Column) -> Column:
    """The parts of ``text`` at ``ranges`` (since, until), which are in order of ``since`` and not none.

    Finding a place takes a scan from the beginning. So a stretch with many
    ranges is cut out first, and places are found from its beginning.
    """
    width = F.ceil(F.sqrt(F.size(ranges))).cast("int")
    some = F.transform(F.sequence(F.lit(0), F.floor((F.size(ranges) - 1) / width).cast("int")), lambda k: F.slice(ranges, k * width + 1, width))
    stretches = F.transform(some, lambda r: F.struct(r.alias("ranges"), F.array_min(r["since"]).alias("at"), F.substring(text, F.array_min(r["since"]) + 1, F.array_max(r["until"]) - F.array_min(r["since"])).alias("text")))
    return F.flatten(F.transform(stretches, lambda s: F.transform(s["ranges"], lambda r: F.substring(s["text"], r["since"] - s["at"] + 1, r["until"] - r["since"]))))


def matches(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of ``pattern`` with their places, in code points, as ``SPANS``."""
    found = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))

    def placed(m: Column) -> Column:
        ends = _running(F.transform(m["values"], lambda v, i: F.length(v) + F.length(F.get(m["gaps"], i))), lambda x, y: x + y)
        return F.transform(F.arrays_zip(ends.alias("end"), m["values"].alias("value")), span)

    def span(s: Column) -> Column:
        return F.struct((s["end"] - F.length(s["value"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"), s["value"].alias("value"))

    return _with(found, lambda m: F.when(F.size(m["values"]) > 0, placed(m)).otherwise(F.array().cast(SPANS)))


def base_spans(text: Column) -> Column:
    """Valid matches of all patterns, by start and then kind."""
    valid = lambda kind: F.filter(matches(text, F.lit(PATTERNS[kind]), kind), lambda s: _valid(kind, s["value"]))
    # Every pattern needs one of these.
    return F.when(text.rlike("[0-9@]"), F.array_sort(F.concat(*map(valid, PATTERNS)))).otherwise(F.array().cast(SPANS))


def replaced(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """``text`` with each span replaced; of spans that overlap, the first stands for the whole."""

    before = F.concat(F.array(F.lit(0)), _running(spans["end"], F.greatest))  # where all earlier spans have ended
    apart = F.transform(F.slice(F.arrays_zip(before.alias("since"), spans.alias("span")), F.lit(1), F.size(spans)), lambda s: F.struct(s["since"].alias("since"), s["span"]["start"].alias("until"), by(s["span"]).alias("by")))

    def joined(kept: Column) -> Column:
        return F.array_join(F.zip_with(_parts(text, kept), kept["by"], lambda part, by: F.concat(part, by)), "")

    whole = F.concat(_with(F.filter(apart, lambda r: r["since"] <= r["until"]), joined), F.substring(text, F.array_max(spans["end"]) + 1, F.length(text)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def words_of(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(text), WORD))


def disclosing_terms(texts: DataFrame, words: DataFrame, threshold: float, contexts: int, reach: int) -> DataFrame:
    """Words that give a value away, as (term).

    ``texts`` (key, text, base) has each different text that has base spans once,
    ``words`` (term, n) the number of different texts with each word outside of
    base spans and, at null, of all texts. Value, word and both together are
    counted in these texts, wherever in them they stand. Near copies of a
    document prove nothing, so at least ``contexts`` different surroundings of
    the value, up to ``reach`` characters on each side, are needed.
    """
    near = F.transform("base", lambda s: F.struct(F.greatest(s["start"] - reach, F.lit(0)).alias("since"), (s["end"] + reach).alias("until")))
    around = F.zip_with("base", _with(near, lambda ranges: _parts(F.col("text"), ranges)), lambda s, part: F.struct(s["value"].alias("value"), F.xxhash64(part).alias("around")))
    held = texts.select("key", F.explode(around).alias("span")).groupBy("key", "span.value").agg(F.min("span.around").alias("around"))
    values = held.groupBy("value").agg(F.count("*").alias("n_value")).where(F.col("n_value") >= contexts)
    total = words.where("term is null").select(F.col("n").alias("total"))
    # No value can reach the threshold with a more common word.
    most = values.agg(F.max("n_value").alias("most")).crossJoin(total).select((1 + F.pow("most", F.lit(threshold)) * F.pow("total", F.lit(1 - threshold))).alias("most"))
    rare = words.where(F.length("term") > 2).join(F.broadcast(most), F.col("n") <= F.col("most")).select("term", "n")  # one row
    held = held.join(values, "value")
    terms = texts.join(held.select("key").distinct(), "key", "left_semi").select("key", F.explode(words_of(replaced(F.col("text"), F.col("base"), lambda s: F.lit(" ")))).alias("term")).join(rare, "term")
    both = held.join(terms, "key").groupBy("value", "term", "n_value", "n", "around").count().groupBy("value", "term", "n_value", "n").agg(F.sum("count").alias("n_both"), F.count("*").alias("places"))
    information = F.log(F.col("total") / F.col("n_value"))
    shared = F.log(F.col("n_both") / F.col("n_value")) + F.log(F.col("total") / F.col("n"))
    return both.where(F.col("places") >= contexts).join(F.broadcast(total)).where(shared >= threshold * information).select("term").distinct()


def apart(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: one that surely has no ``key`` of ``keys``, and the rest.

    A join with ``keys`` then has to move only the rest, not all the long texts.
    Each key sets one bit by its hash; all bits together take 8 MB at most.
    """
    bit = F.pmod(F.xxhash64("key"), F.lit(BLOCK * BLOCKS))
    block, place = F.floor(bit / BLOCK).alias("block"), bit % BLOCK
    bits = keys.groupBy(block).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("block", block).join(F.broadcast(bits), "block", "left")
    is_set = F.coalesce(F.getbit(byte, (place % 8).cast("int")), F.lit(0)) == 1
    return marked.where(~is_set).select(*rows.columns), marked.where(is_set).select(*rows.columns)


def find_personal_data(docs: DataFrame, threshold: float = 0.8, contexts: int = 3, reach: int = 60) -> DataFrame:
    """Each row of ``docs`` (text, any others) as ``row``, with ``text`` and all its ``spans``.

    Null text counts as empty and has no spans. Repeated rows each give a row.
    A span has its start, the place of its kind in ``KINDS``, end and value.
    """
    spark, text = docs.sparkSession, F.coalesce("row.text", F.lit(""))
    folder, copied, counts, telling, holding = (fresh_dir(spark, name) for name in ("personal-data", "copied-texts", "word-texts", "telling-words", "telling-texts"))
    scanned = docs.select(F.struct("*").alias("row")).select("row", base_spans(text).alias("base"), F.md5(text).alias("name"))
    scanned.withColumn("key", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)

    first = rows.groupBy("name").agg(F.min("key").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    rows.select("name", "key").join(first, "name").where("key <> first").select("key").write.parquet(copied)
    copies, texts = spark.read.parquet(copied), rows.select("key", text.alias("text"), "base")
    single, others = apart(texts, copies)
    each = F.array_append(words_of(replaced(F.col("text"), F.col("base"), lambda s: F.lit(" "))), F.lit(None).cast("string"))
    words = single.union(others.join(copies, "key", "left_anti")).select(F.explode(each).alias("term"))
    words.groupBy("term").agg(F.count("*").alias("n")).where(f"term is null or n >= {contexts}").write.parquet(counts)
    disclosing_terms(texts.where(F.size("base") > 0).join(copies, "key", "left_anti"), spark.read.parquet(counts), threshold, contexts, reach).write.parquet(telling)

    held = texts.select("key", F.explode(words_of(F.col("text"))).alias("term")).join(spark.read.parquet(telling), "term")
    held.groupBy("key").agg(F.collect_set("term").alias("terms")).write.parquet(holding)
    held = spark.read.parquet(holding)
    without, others = apart(rows.select("key", "row", "base"), held)
    found = without.withColumn("terms", F.lit(None).cast("array<string>")).unionByName(others.join(held, "key", "left")).withColumn("text", text)
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    terms = matches(F.col("text"), pattern, "term")
    spans = F.when(F.col("terms").isNotNull(), F.array_sort(F.concat("base", terms))).otherwise(F.col("base"))
    return found.select("row", "text", spans.alias("spans"))


def described(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kind = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def sanitised(found: DataFrame) -> DataFrame:
    """The rows given to ``find_personal_data``, with each span in ``text`` generalised to its kind, such as [email].

    Of spans that overlap, the first names the whole; null text stays null.
    """
    kind = lambda s: F.get(F.array(*[F.lit(f"[{k}]") for k in KINDS]), s["kind"])
    text = F.when(F.size("spans") > 0, replaced(F.col("text"), F.col("spans"), kind)).otherwise(F.col("row.text"))
    return found.select("row", text.alias("clean")).select(F.col("row").withField("text", F.col("clean")).alias("row")).select("row.*")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the patterns' spans, and all spans."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = F.filter(spans, lambda s: s["kind"] < len(PATTERNS))
    return find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")).select(
        "row.doc_id", *map(count, PATTERNS), F.sha2(described(base), 256).alias("base_sha256"), described(spans).alias("spans"), count("term")
    )
