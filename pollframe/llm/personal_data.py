"""Personal data in texts: fixed rules, and identifiers that the words before them give away.

Rules find e-mail and IP addresses, card numbers and international phone numbers. These seeds
induce lexical patterns, the two words before an identifier. Patterns and the values that follow
them form a graph: a pattern is as good as the values it introduces, out of everything it
introduces anywhere, and a value is as good as its patterns. After a few rounds, values that no
rule accepts but good patterns introduce are identifiers too: numbers, and any other words that
are rarely met elsewhere. Other words are looked at only after patterns that mostly stand before
rule matches and numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollframe.llm.exact_dedup import filter_slot
from pollframe.plans.storage import output_path, write_table
from pollframe.sources.tables import read_table

# What each kind looks like. Quantifiers that never need to give back are possessive, and a match
# begins where a run of its characters does or the match before ended, so long runs cost no more
# than their length. The last kind is any number of six digits or more, the candidates.
KINDS = ("email", "ip", "card", "phone")
SHAPES = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    r"(?:(?<![0-9])|\G)[0-9](?:[\x20().-]{0,2}[0-9]){5,}+",
)
CANDIDATE = len(KINDS)
WORD = r"[^\x20\x09-\x0D]++"
SPACE = r"[\x20\x09-\x0D]"
# What a pattern introduces: an address in words (name at host dot org), groups of which most hold
# digits (GB82 WEST 1234), or else one word; without marks around it.
CORE = r"[\p{L}\p{N}](?:[^\x20\x09-\x0D]*[\p{L}\p{N}])?"
GROUP = rf"(?=[^\x20\x09-\x0D]*[0-9]){CORE}"
INTRODUCED = (
    rf"^({SPACE}*+[^\x20\x09-\x0D\p{{L}}\p{{N}}+]*+)(\+?(?:{CORE}(?:{SPACE}+[\[(]?(?i:at|dot)[\])]?{SPACE}+{CORE})++"
    rf"|(?:[A-Z]{{1,3}}{SPACE}+)?{GROUP}(?:{SPACE}+(?:{GROUP}|[A-Z]{{2,}}(?={SPACE}+[^\x20\x09-\x0D]*[0-9])))*+|{CORE}))"
)
# So many words after a pattern are looked at first. What ends within two words of them may go on,
# and is sought again in all the text that follows.
REACH = 20
# The two words before an identifier, if characters before them show that the first is whole.
PAIR = rf"({WORD}{SPACE}++{WORD}){SPACE}*+$"
NEAR = 60
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# A pattern needs so many different seeds.
LEAST_SEEDS = 5
ROUNDS, CONFIDENT = 3, 0.8


def _pattern(gap: Column) -> Column:
    """The last two words, sought near the end first and in the whole gap if they are longer."""
    near = F.regexp_extract(F.right(gap, F.lit(NEAR)), rf"{SPACE}{PAIR}", 1)
    return F.when(near != "", near).otherwise(F.regexp_extract(gap, rf"(?:^|{SPACE}){PAIR}", 1))


def _matches(text: Column, kind: int) -> Column:
    """All matches of a shape in order, each with the number of characters since the last one and the two words before it."""
    return F.zip_with(
        F.regexp_extract_all(text, F.lit(SHAPES[kind]), F.lit(0)),
        F.split(text, SHAPES[kind], -1),
        lambda value, gap: F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), value.alias("value"), _pattern(gap).alias("before")),
    )


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled and its digits added, sum to a multiple of ten."""
    n = F.length(digits)

    def add(total, i):
        digit = F.substring(digits, n - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def _is_valid() -> Column:
    digits = F.regexp_replace("value", "[^0-9]", "")
    return (
        F.when(F.col("kind") == 1, F.col("value").rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))
        .when(F.col("kind") == 2, F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False))
        .when(F.col("kind") == 3, F.length(digits).between(8, 15))
        .otherwise(F.col("kind") == 0)
    )


def _among(df: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """The rows whose ``name`` is in ``wanted``, and a few others.

    A Bloom filter of bounded size drops nearly all other rows before a shuffle, however many
    values are wanted.
    """
    slots = filter_slot(wanted, F.xxhash64(name)).groupBy("block").agg(F.bit_or("bits").alias("wanted"))
    tested = filter_slot(df, F.xxhash64(name)).join(F.broadcast(slots), "block")
    return tested.where(F.col("wanted").bitwiseAND(F.col("bits")) == F.col("bits")).select(*df.columns)


def _places(rows: DataFrame, patterns: DataFrame) -> DataFrame:
    """Every place of a pattern, and a few others: ``row``, ``i`` (number of words before it) and ``pattern``."""
    word = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    pairs = F.zip_with(word, F.slice(word, 2, F.size(word)), lambda a, b: F.concat(a, F.lit(" "), b))
    return _among(rows.select("row", F.posexplode(pairs).alias("i", "pattern")).where("pattern is not null"), patterns, "pattern")


def _introduced(rows: DataFrame, places: DataFrame, matches: DataFrame) -> DataFrame:
    """The words that follow patterns, except where a rule or a number has matched."""
    at = places.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("i", "pattern"))).alias("at"))
    piece = F.regexp_extract_all("text", F.lit(f"{SPACE}*+{WORD}"), F.lit(0))
    pieces = _among(rows.select("row", "text"), places, "row").join(at, "row").select("row", "at", piece.alias("piece"))

    def follow(x, k):
        last = F.coalesce(F.get("at", k - 1)["i"] + 2, F.lit(0))
        gap = F.length(F.array_join(F.slice("piece", last + 1, x["i"] + 2 - last), ""))
        ahead = lambda n: F.array_join(F.slice("piece", x["i"] + 3, n), "")
        cut = F.length(F.regexp_extract(ahead(F.lit(REACH)), INTRODUCED, 0)) > F.length(ahead(F.lit(REACH - 2)))
        after = F.when(cut, ahead(F.size("piece"))).otherwise(ahead(F.lit(REACH)))
        return F.struct(x["i"].alias("i"), x["pattern"].alias("pattern"), gap.alias("gap"), after.alias("after"))

    before = Window.partitionBy("row").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        pieces.select("row", F.inline(F.transform("at", follow)))
        .select("row", "i", "pattern", "gap", F.regexp_extract("after", INTRODUCED, 1).alias("lead"), F.regexp_extract("after", INTRODUCED, 2).alias("value"))
        .withColumn("start", F.sum("gap").over(before) + F.length("lead")).withColumn("end", F.col("start") + F.length("value")).where("value <> ''")
    )
    taken = matches.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("taken"))
    apart = lambda x: (x["end"] <= F.col("start")) | (F.col("end") <= x["start"])
    beyond = lambda x: (x["kind"] == CANDIDATE) & ((F.col("start") < x["start"]) | (x["end"] < F.col("end")))
    free = F.coalesce(F.forall("taken", lambda x: apart(x) | beyond(x)), F.lit(True))
    return found.join(taken, "row", "left").where(free).select("row", "start", "end", "value", "pattern")


def _shares(rows: DataFrame, introduced: DataFrame) -> DataFrame:
    """How much of a value's occurrences patterns introduce, judged by its rarest word."""
    cores = lambda text: F.explode(F.regexp_extract_all(F.lower(text), F.lit(CORE), F.lit(0))).alias("word")
    values = introduced.groupBy("value").agg(F.count("*").alias("n"))
    parts = values.select("value", "n", cores("value"))
    met = _among(rows.select(cores("text")), parts.select("word"), "word").groupBy("word").agg(F.count("*").alias("met"))
    return parts.join(met, "word").groupBy("value").agg(F.least(F.lit(1.0), F.max(F.col("n") / F.col("met"))).alias("share"))


def _discovered(rows: DataFrame, matches: DataFrame, seeds: DataFrame, numbers: DataFrame) -> DataFrame:
    """Places of values that good patterns introduce, each with the kind of the value's best pattern."""
    keep = lambda df, name: write_table(df, output_path(rows.sparkSession, "personal_data", name))
    patterns = keep(
        seeds.where("pattern <> ''").groupBy("pattern").agg(F.count_distinct("value").alias("seeds"), F.mode("kind", deterministic=True).alias("kind"))
        .where(F.col("seeds") >= LEAST_SEEDS), "patterns"
    )
    met = _places(rows, patterns).groupBy("pattern").agg(F.count("*").alias("met"))
    likely = seeds.select("pattern").unionByName(numbers.select("pattern")).groupBy("pattern").agg(F.count("*").alias("likely"))
    patterns = keep(patterns.join(met, "pattern").join(likely, "pattern"), "counted")
    # Only patterns that mostly stand before identifiers and numbers can give other words away.
    telling = patterns.where(F.col("likely") >= CONFIDENT * F.col("met"))
    places = keep(_places(rows, telling).join(telling.select("pattern"), "pattern").select("row", "i", "pattern"), "places")
    words = keep(_introduced(rows, places, matches), "introduced")
    shares = keep(_shares(rows, words), "shares")
    edge = lambda df, seed, number: df.select("pattern", "value", F.lit(seed).alias("seed"), F.lit(number).alias("number"))
    edges = edge(seeds, 1.0, True).unionByName(edge(numbers, 0.0, True)).unionByName(edge(words, 0.0, False))
    edges = keep(edges.groupBy("pattern", "value", "number").agg(F.count("*").alias("n"), F.max("seed").alias("seed")), "values")
    edges = edges.join(patterns.drop("seeds", "likely"), "pattern").join(shares, "value", "left")
    edges = keep(edges.withColumn("share", F.when(F.col("number"), 1.0).otherwise(F.col("share"))), "graph")
    scored = edges.withColumn("good", F.col("seed"))
    # A number may well be an identifier; other words speak for their patterns only once they are surely one.
    counted = F.when(F.col("number") | (F.col("good") >= CONFIDENT), F.col("good")).otherwise(0.0)
    for _ in range(ROUNDS):
        trust = scored.groupBy("pattern").agg(F.least(F.lit(1.0), F.sum(F.col("n") * counted) / F.max("met")).alias("trust"))
        judged = edges.join(trust, "pattern")
        values = judged.groupBy("value", "number").agg(F.greatest(F.max("seed"), F.max(F.col("trust") * F.col("share"))).alias("good"), F.max_by("kind", "trust").alias("as"))
        scored = edges.join(values, ["value", "number"])
    good = keep(scored.where((F.col("seed") == 0) & (F.col("good") >= CONFIDENT)).select("value", "number", "as").distinct(), "discovered")
    every = numbers.withColumn("number", F.lit(True)).unionByName(words.withColumn("number", F.lit(False)))
    return every.join(good, ["value", "number"]).select("row", F.col("as").alias("kind"), "start", "end")


def personal_spans(documents: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    Returns a row for each document: ``doc_id``, ``base`` (what the rules find) and ``added`` (what
    patterns find besides), both arrays of ``kind`` (a place in ``KINDS``), ``start`` and ``end``
    (code points, end exclusive), sorted.

    Matches of one kind don't overlap; one that fails its check is dropped without another try.
    Null counts as empty, repeated rows are searched one by one, and other columns are ignored.
    """
    spark = documents.sparkSession
    keep = lambda df, name: write_table(df, output_path(spark, "personal_data", name))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # What follows the last match comes without a value.
    found = F.filter(F.concat(*(_matches(F.col("text"), k) for k in range(len(SHAPES)))), lambda x: x["value"].isNotNull())
    rows = keep(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", found.alias("found")), "matches")
    before = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    matches = (
        rows.select("row", F.posexplode("found").alias("i", "x")).select("row", "i", "x.*").withColumn("end", F.sum(F.col("gap") + F.length("value")).over(before))
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn("pattern", F.lower(F.regexp_replace("before", rf"{SPACE}+", " ")))
        .where((F.col("kind") == CANDIDATE) | _is_valid())
        .select("row", "kind", "start", "end", "value", "pattern")
    )
    matches = keep(matches, "spans")
    base, numbers = matches.where(F.col("kind") < CANDIDATE), matches.where(F.col("kind") == CANDIDATE)
    # Numbers within something that a rule has found are no candidates.
    taken = base.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("taken"))
    free = numbers.join(taken, "row", "left").where(~F.coalesce(F.exists("taken", lambda x: (x["start"] < F.col("end")) & (F.col("start") < x["end"])), F.lit(False)))
    free = keep(free.drop("taken", "kind"), "candidates")
    added = _discovered(rows, matches, base, free).withColumn("is_base", F.lit(False))
    every = base.select("row", "kind", "start", "end", F.lit(True).alias("is_base")).unionByName(added)
    spans = lambda own: F.array_sort(F.collect_list(F.when(F.col("is_base") == own, F.struct("kind", "start", "end"))))
    grouped = every.groupBy("row").agg(spans(True).alias("base"), spans(False).alias("added"))
    none = F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")
    return rows.select("row", "doc_id").join(grouped, "row", "left").select("doc_id", F.coalesce("base", none).alias("base"), F.coalesce("added", none).alias("added"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind each document of the corpus holds, and where."""
    found = personal_spans(read_table(spark, folder, "documents"))
    name = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name[x["kind"]], x["start"], x["end"])), ",")
    # A second parameter of the condition would be the place in the array, so the kind comes from outside.
    count = lambda k: F.size(F.filter("base", lambda x: x["kind"] == k)).cast("long")
    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed(F.array_sort(F.concat("base", "added"))).alias("spans"))
