"""Personal data: patterns find identifiers, corpus co-occurrence finds terms that give them away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  A term in the same texts may reveal such an identifier as well: a name
that appears wherever one address does tells as much as the address.  How much a
term says about an identifier is their pointwise mutual information over the
distinct texts of the corpus, as a share of the identifier's own information.
Terms above a threshold are generalised to a mark, those that all but name the
identifier are removed, in every text that mentions them.

A term and an identifier have to meet in three texts that were written apart.  One
text alone is no evidence: each of its rare words would seem to give the identifier
away.  Nor are its near copies, which share these words, so they count as one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescope.llm.components import connected_components
from nudgescope.llm.tables import join_small, read_table, words_of

KINDS = ("email", "ip", "card", "phone", "term")
# The first character cannot continue a match that a search from the left would have begun earlier.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
TERM = r"\p{L}[\p{L}\p{M}'-]{2,}"
GENERALISE_FROM, REMOVE_FROM = 0.8, 0.95
LEAST_TEXTS = 3
# Near copies share this part of their five-word shingles, by a sketch of 16 bands of 3 hashes.
NEAR_COPY, BANDS, BAND_HASHES = 0.75, 16, 3
SPAN = "struct<start:int, kind:int, end:int>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    """Whether the digits' sum is a multiple of 10, every second one from the right doubled, less 9 if above 9."""
    places = F.transform(F.split(F.reverse(_digits(match)), ""), lambda d, i: F.struct(d.try_cast("int").alias("digit"), (i % 2 == 1).alias("double")))
    worth = lambda p: F.when(~p["double"], p["digit"]).otherwise(p["digit"] * 2 - F.when(p["digit"] > 4, 9).otherwise(0))
    return F.aggregate(places, F.lit(0), lambda total, p: total + F.coalesce(worth(p), F.lit(0))) % 10 == 0


ACCEPTED = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: match.rlike(rf"^{IP_PART}\.{IP_PART}\.{IP_PART}\.{IP_PART}$"),
    "card": lambda match: F.length(_digits(match)).between(14, 19) & _passes_luhn(match),
    "phone": lambda match: F.length(_digits(match)).between(10, 15),
}


def find_spans(text: Column, kind: str, pattern: str, accept) -> Column:
    """Where a pattern matches, as ``array<SPAN>`` in characters; matches that are not accepted are dropped."""
    # What lies between the matches tells where they stand.
    pieces = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1), lambda match, gap: F.struct(
        match.alias("match"), F.length(gap).alias("gap")))
    matches = F.filter(pieces, lambda p: p["match"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(found: Column, piece: Column) -> Column:
        begin = found["at"] + piece["gap"]
        end = begin + F.length(piece["match"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")).cast(SPAN)
        return F.struct(end.alias("at"), F.when(accept(piece["match"]), F.concat(found["spans"], F.array(span)))
                        .otherwise(found["spans"]).alias("spans"))

    return F.aggregate(matches, start, add, lambda found: found["spans"])


def find_identifiers(text: Column) -> Column:
    """All identifiers of a text by start and kind; the patterns run only on texts that can match."""
    none = F.array().cast(f"array<{SPAN}>")
    can_match = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")),
                 "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"[0-9](?:[ -]?[0-9]){13}")}
    return F.array_sort(F.concat(*[
        F.when(can_match[kind], find_spans(text, kind, pattern, ACCEPTED[kind])).otherwise(none) for kind, pattern in PATTERNS.items()]))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = lambda span: F.get(F.array(*map(F.lit, KINDS)), span["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def terms_of(text: Column) -> Column:
    """The distinct terms of a text in lower case, without those inside addresses; other identifiers have no letters."""
    plain = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], "@")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(F.lower(plain), F.lit(TERM), F.lit(0)))


def group_near_copies(texts: DataFrame) -> DataFrame:
    """``text_hash`` and ``origin``, the least hash among its near copies, for texts that have any.

    Texts whose sketches agree in one band are compared with the first of them,
    so a group of copies costs no pairs.  Texts of fewer than five words have
    one shingle, texts without words none.
    """
    words = texts.select("text_hash", words_of(F.lower("text")).alias("words")).where(F.size("words") > 0)
    shingles = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - 4, F.lit(1))), lambda i: F.xxhash64(F.slice("words", i, 5)))
    least = [F.min(F.xxhash64(F.lit(seed), "shingle")) for seed in range(BANDS * BAND_HASHES)]
    sketches = words.select("text_hash", F.explode(shingles).alias("shingle")).groupBy("text_hash").agg(F.array(*least).alias("sketch")).checkpoint()
    band = lambda b: F.xxhash64(F.lit(b), F.slice("sketch", b * BAND_HASHES + 1, BAND_HASHES))
    banded = sketches.select("text_hash", "sketch", F.explode(F.array(*map(band, range(BANDS)))).alias("band"))
    firsts = banded.groupBy("band").agg(F.count("*").alias("n"), F.min(F.struct("text_hash", "sketch")).alias("first")).where("n > 1")
    equal = F.size(F.filter(F.zip_with("sketch", "first.sketch", lambda x, y: x == y), lambda same: same))
    links = join_small(banded, firsts, "band").where(equal >= NEAR_COPY * BANDS * BAND_HASHES).select(
        "text_hash", F.col("first.text_hash").alias("first")).where("text_hash != first")
    return connected_components(links).withColumnsRenamed({"node": "text_hash", "component": "origin"})


def telling_terms(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``term`` and ``disclosure`` of the terms that disclose an identifier.

    ``texts`` has ``text`` and ``text_hash``; ``found`` has ``text_hash`` and
    ``values``, the identifiers of each text.  Copies of a text count once, and
    so do near copies among the texts that share an identifier.
    """
    copies = found.groupBy("text_hash").agg(F.count("*").alias("n_copies")).checkpoint()
    holders = found.select("text_hash", F.explode("values").alias("value")).distinct().checkpoint()
    shared = holders.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS)
    holders = join_small(holders, shared, "value").where("n is not null").drop("n").checkpoint()
    sharing = join_small(texts, holders.select("text_hash", F.lit(True).alias("shares")).distinct(), "text_hash").where("shares")
    sharing = sharing.dropDuplicates(["text_hash"]).select("text_hash", "text").checkpoint()
    origins = group_near_copies(sharing).checkpoint()
    alike = origins.groupBy("origin").agg(F.count("*").alias("n_alike")).checkpoint()
    n_texts = float(max(copies.count() - origins.count() + alike.count(), 1))

    origin = F.coalesce("origin", "text_hash").alias("origin")
    holders = join_small(holders, origins, "text_hash").select("text_hash", "value", origin).checkpoint()
    recurring = holders.groupBy("value").agg(F.count_distinct("origin").alias("n_value")).where(F.col("n_value") >= LEAST_TEXTS).checkpoint()
    # A term in more texts than this stays below the threshold even if it is in all texts with the identifier.
    most = lambda n_value: n_texts * (n_value / n_texts) ** GENERALISE_FROM + 1
    most_of_all = most(recurring.agg(F.max("n_value")).first()[0] or 0)

    held = join_small(holders, recurring, "value").where("n_value is not null").groupBy("text_hash", "origin").agg(
        F.collect_list(F.struct("value", "n_value")).alias("held"))
    near = join_small(sharing, held, "text_hash").where("held is not null").select(
        "origin", "held", F.explode(terms_of(F.col("text"))).alias("term")).checkpoint()
    wanted = near.groupBy("term").agg(F.count_distinct("origin").alias("n_near")).where(F.col("n_near").between(LEAST_TEXTS, most_of_all))

    # Each of n copies, near or exact, counts as one n-th of a text, so that no text has to be moved to be counted once.
    sizes = join_small(join_small(copies, origins, "text_hash"), alike, "origin").select(
        "text_hash", (F.col("n_copies") * F.coalesce("n_alike", F.lit(1))).alias("n_copies")).where("n_copies > 1")
    # All terms are counted, and only then looked up: few texts share an identifier, but most words of the corpus stand in them.
    words = join_small(texts.select("text_hash", terms_of(F.col("text")).alias("terms")), sizes, "text_hash").select(
        F.explode("terms").alias("term"), (1 / F.coalesce("n_copies", F.lit(1))).alias("share"))
    counts = words.groupBy("term").agg(F.round(F.sum("share")).alias("n_term")).where(F.col("n_term") <= most_of_all)
    counts = join_small(counts, wanted, "term").where("n_near is not null").select("term", "n_term")
    pairs = join_small(near, counts, "term").where("n_term is not null").select("origin", "term", "n_term", F.explode("held").alias("h")).select(
        "origin", "term", "n_term", "h.*").where(F.col("n_term") <= most(F.col("n_value")))
    pairs = pairs.groupBy("value", "term", "n_value", "n_term").agg(F.count_distinct("origin").alias("n_both")).where(F.col("n_both") >= LEAST_TEXTS)
    information = F.log2(n_texts / F.col("n_value"))
    shared = F.log2(F.col("n_both") * n_texts / (F.col("n_value") * F.col("n_term")))
    return pairs.where(information > 0).groupBy("term").agg(F.max(shared / information).alias("disclosure")).where(
        F.col("disclosure") >= GENERALISE_FROM)


def find_mentions(texts: DataFrame, telling: DataFrame) -> DataFrame:
    """``text_hash``, the spans of all telling ``terms`` and the starts of those to be ``removed``, for texts that have any."""
    words = texts.select("text_hash", F.explode(terms_of(F.col("text"))).alias("term"))
    by_text = join_small(words, telling, "term").where("disclosure is not null").groupBy("text_hash").agg(
        F.collect_set("term").alias("hidden"), F.collect_set(F.when(F.col("disclosure") >= REMOVE_FROM, F.col("term"))).alias("gone"))
    spans = lambda terms: find_spans(F.col("text"), "term", TERM, lambda match: F.array_contains(terms, F.lower(match)))
    return join_small(texts, by_text, "text_hash").where("hidden is not null").select(
        "text_hash", spans("hidden").alias("terms"), F.transform(spans("gone"), lambda s: s["start"]).alias("removed")).dropDuplicates(["text_hash"])


def find_personal_data(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Each document as a struct ``doc`` with ``base`` and ``spans``, arrays of ``SPAN``, and ``removed``.

    ``base`` holds the identifiers, ``spans`` revealing terms as well, both by
    start and kind; ``removed`` holds the starts of terms that are to go.  A
    missing text is empty.  Without ``keep_text`` the struct has ``doc_id`` alone.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    based = docs.select(F.struct("*").alias("doc"), text.alias("text")).select(
        "doc", F.xxhash64("text").alias("text_hash"), "text", find_identifiers(F.col("text")).alias("base"))
    values = F.transform("base", lambda s: F.lower(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    found = based.select("doc.doc_id", "text_hash", "base", values.alias("values")).checkpoint()
    texts = based.select("text", "text_hash")
    by_text = find_mentions(texts, telling_terms(texts, found))
    # Parts of an identifier are covered already.
    apart = lambda term: ~F.exists("base", lambda s: (s["start"] < term["end"]) & (term["start"] < s["end"]))
    rows = based.select("doc", "text_hash", "base") if keep_text else found.select(F.struct("doc_id").alias("doc"), "text_hash", "base")
    return join_small(rows, by_text, "text_hash").select("doc", "base", F.when(F.col("terms").isNull(), F.col("base")).otherwise(
        F.array_sort(F.concat("base", F.filter("terms", apart)))).alias("spans"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents, with their columns, with a mark such as ``[email]`` for each identifier and revealing term.

    Terms that all but name an identifier are removed without a mark.  Of spans
    that overlap, the first is replaced and the others go with it.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    cut = lambda begin, end: F.substring(text, begin + 1, end - begin)
    name = lambda s: F.concat(F.lit("["), F.get(F.array(*map(F.lit, KINDS)), s["kind"]), F.lit("]"))
    mark = lambda s: F.when((s["kind"] == KINDS.index("term")) & F.array_contains("removed", s["start"]), "").otherwise(name(s))
    step = lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.when(s["start"] >= done["at"], F.concat(done["text"], cut(done["at"], s["start"]), mark(s))).otherwise(done["text"]).alias("text"))
    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                        lambda done: F.concat(done["text"], cut(done["at"], F.length(text))))
    found = find_personal_data(docs)
    return found.select(*[F.when(F.size("spans") > 0, clean).otherwise(F.col("doc.text")).alias(c) if c == "text" else F.col(f"doc.`{c}`")
                          for c in docs.columns])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: numbers by kind, and where it stands."""
    found = find_personal_data(read_table(spark, data_dir, "documents"), keep_text=False)
    n = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc.doc_id", *map(n, PATTERNS), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
