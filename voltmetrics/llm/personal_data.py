"""Find personal data by pattern, and more of it by the words that stand before it.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  Their matches are the seeds of a bootstrapped extraction: the two
words before an identifier are a lexical pattern, and a graph links each
pattern to the identifiers seen after it.  Scores pass back and forth between
patterns and identifiers; an unknown identifier that follows patterns known to
announce one kind is taken for that kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmetrics.session import shared_dir

KINDS = ("email", "ip", "card", "phone")
# The patterns start at the start of a run of their own characters, or where the last match
# ended: anywhere else they cannot match first, and trying would take quadratic time on long runs.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Other identifiers: neighbouring groups of digits, or else whole words with a digit or an at sign.
_GROUP = r"(?![0-9]++(?:\.[0-9]++){3})[0-9][0-9()/.-]*+(?![\w@%+])"
IDENTIFIER = (rf"(?<!\S)(?:[+(]*+{_GROUP}(?:\x20(?:[/-]\x20)?\(?{_GROUP})*+\S*+"
              r"|[^\s0-9@]*+[0-9@]\S*+)")
BYTE_NUMBER = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"

# Matches are placed in groups of this many: adding to an array copies it, which over a whole
# text would take quadratic time.
GROUP = 512
# Characters before an identifier in which its two context words are looked for.
CONTEXT_CHARS = 60
ROUNDS = 3
# A pattern needs this many different identifiers, and an identifier this score.
MIN_SUPPORT = 5
MIN_SCORE = 0.8


def _in_groups(items: Column) -> Column:
    """An array cut into arrays of ``GROUP`` items; the last one may be shorter or empty."""
    numbers = F.sequence(F.lit(0), F.floor(F.size(items) / GROUP).cast("int"))
    return F.transform(numbers, lambda i: F.slice(items, i * GROUP + 1, F.lit(GROUP)))


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """All matches from left to right, as ``(kind, start, end, value, context)`` in code points."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(gaps, found, lambda gap, value: F.struct(
        value.alias("value"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"),
        F.char_length(gap).alias("gap"), F.char_length(value).alias("length")))

    def place(spans: Column, step: Column) -> Column:
        last = F.element_at(spans, -1)
        start = last["end"] + step["gap"]
        # The words before a match may reach into the matches before it.
        context = F.right(F.concat(last["context"], last["value"], step["before"]), F.lit(CONTEXT_CHARS))
        return F.array_append(spans, F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), (start + step["length"]).alias("end"),
            step["value"].alias("value"), context.alias("context")))

    zero, empty = F.lit(0).cast("long"), F.lit("")
    first = F.struct(F.lit(kind).alias("kind"), zero.alias("start"), zero.alias("end"), empty.alias("value"),
                     empty.alias("context"))

    def add_group(groups: Column, group: Column) -> Column:
        # Each group begins with the last match of the one before, which places its own.
        last = F.element_at(F.element_at(groups, -1), -1)
        return F.array_append(groups, F.aggregate(group, F.array(last), place))

    def placed(matches: Column) -> Column:
        return F.aggregate(_in_groups(matches), F.array(F.array(first)), add_group,
                           lambda groups: F.flatten(F.transform(groups, lambda g: F.slice(g, F.lit(2), F.size(g)))))

    # The last gap has no match after it.  As the variable of a lambda, the matches are found once only.
    matches = F.filter(steps, lambda step: step["value"].isNotNull())
    return F.element_at(F.transform(F.array(matches), placed), 1)


def _apart_from(spans: Column, taken: Column) -> Column:
    """Those of ``spans``, which come in order, that overlap none of ``taken``."""
    def overlap(one: Column, start: Column, end: Column) -> Column:
        return (one["start"] < end) & (start < one["end"])

    def in_group(group: Column) -> Column:
        # Each span is compared only with those within reach of its group.
        near = F.filter(taken, lambda t: overlap(t, F.get(group, F.lit(0))["start"], F.get(group, F.size(group) - 1)["end"]))
        return F.flatten(F.transform(F.array(near), lambda own: F.filter(
            group, lambda s: ~F.exists(own, lambda t: overlap(t, s["start"], s["end"])))))

    return F.flatten(F.transform(_in_groups(spans), in_group))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    places = F.filter(F.split(F.reverse(digits), ""), lambda d: d != "")
    doubled = F.transform(places, lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def base_spans(text: Column) -> Column:
    """The matches of the four fixed patterns that pass their checks, by kind and place."""
    none = F.filter(_spans(F.lit(""), "x", 0), lambda _: F.lit(False))

    def spans(kind: int, pattern: str, sign: str, passes) -> Column:
        # Most texts lack the sign that a kind needs and are not searched further.
        return F.when(text.rlike(sign), F.filter(_spans(text, pattern, kind), lambda s: passes(s["value"]))) \
            .otherwise(none)

    return F.concat(
        spans(0, EMAIL, "@", lambda v: F.lit(True)),
        spans(1, IP, r"[0-9]\.[0-9]", lambda v: v.rlike(BYTE_NUMBER)),
        spans(2, CARD, r"[0-9][\x20-]?[0-9][\x20-]?[0-9]",
              lambda v: (F.char_length(_digits(v)) <= 19) & _passes_luhn(_digits(v))),
        spans(3, PHONE, r"\+[0-9]", lambda v: F.char_length(_digits(v)).between(9, 15)))


def _context(span: Column) -> Column:
    """The two words before a span, in lower case; null where there are fewer."""
    words = F.regexp_extract(span["context"], r"(\S+)\s+(\S+)\s*$", 0)
    return F.nullif(F.lower(F.regexp_replace(F.trim(words), r"\s+", " ")), F.lit(""))


def discover(seen: DataFrame) -> DataFrame:
    """Identifiers of unknown kind that their contexts give away: ``(value, kind)``.

    ``seen(context, value, kind)`` holds every identifier with the words before
    it; ``kind`` is null where no fixed pattern matched.  A pattern's score for
    a kind is the mean score of its identifiers, an identifier's the mean of
    its patterns; seeds keep score 1.
    """
    links = seen.where("context IS NOT NULL").groupBy("context", "value").agg(F.max("kind").alias("seed"))
    wide = links.groupBy("context").agg(F.count(F.lit(1)).alias("n"), F.count("seed").alias("seeds")) \
        .where((F.col("n") >= MIN_SUPPORT) & (F.col("seeds") > 0)).select("context")
    links = links.join(wide, "context").checkpoint()
    scores = [f"s{k}" for k in range(len(KINDS))]
    known = links.select("context", "value", "seed", *[
        F.when(F.col("seed") == k, 1.0).otherwise(0.0).alias(s) for k, s in enumerate(scores)])
    for _ in range(ROUNDS):
        patterns = known.groupBy("context").agg(*[F.avg(s).alias(s) for s in scores])
        values = links.join(patterns, "context").groupBy("value").agg(*[F.avg(s).alias(s) for s in scores])
        known = links.join(values, "value").select("context", "value", "seed", *[
            F.when(F.col("seed").isNull(), F.col(s)).otherwise((F.col("seed") == k).cast("double")).alias(s)
            for k, s in enumerate(scores)]).checkpoint()
    best = F.greatest(*scores)
    kind = F.coalesce(*[F.when(F.col(s) == best, F.lit(k)) for k, s in enumerate(scores)])
    return known.where(F.col("seed").isNull() & (best >= MIN_SCORE)).select("value", kind.alias("kind")).distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, base, extra)`` of every row: spans ``(kind, start, end)`` in code points.

    ``base`` are the spans of the fixed patterns and ``extra`` those found by
    context, which never overlap them.  A null text has none.  Rows that repeat
    a ``doc_id`` are told apart by their text.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                       base_spans(text).alias("base"),
                       F.when(text.rlike("[0-9@]"), _spans(text, IDENTIFIER, -1)).alias("others")).checkpoint()
    rows = rows.withColumn("others", _apart_from(F.col("others"), F.col("base")))
    seeds = rows.select(F.explode("base").alias("s")).select(
        _context(F.col("s")).alias("context"), "s.value", "s.kind")
    others = rows.select("doc_id", "text_hash", F.explode("others").alias("s"))
    unknown = others.select(_context(F.col("s")).alias("context"), "s.value", F.lit(None).cast("int").alias("kind"))
    found = others.withColumn("value", F.col("s.value")).join(discover(seeds.unionByName(unknown)), "value") \
        .select("doc_id", "text_hash", F.struct("kind", "s.start", "s.end").alias("span")).distinct() \
        .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list("span")).alias("extra"))
    found = found.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "extra")
    plain = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    return rows.join(found, same, "left").select(
        "doc_id", "text_hash", plain.alias("base"), F.coalesce("extra", F.filter(plain, lambda _: F.lit(False))).alias("extra"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and start, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per row: how many identifiers of each kind the fixed patterns find, a digest of them, and all spans.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` and
    ``n_extra``, the number of spans that only their context gave away.
    """
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return find_personal_data(docs).select(
        "doc_id", *counts, F.sha2(as_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        as_text(F.concat("base", "extra")).alias("spans"), F.size("extra").cast("long").alias("n_extra"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each identifier replaced by its kind in brackets, such as ``[email]``.

    All columns are kept; ``n_chars``, if there is one, follows the new text.
    Where identifiers overlap, the first one's kind stands for both.
    """
    found = find_personal_data(docs).where("size(base) + size(extra) > 0").groupBy("doc_id", "text_hash").agg(
        F.first(F.array_sort(F.transform(F.concat("base", "extra"), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))).alias("spans")) \
        .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "spans")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    text, kinds = F.col("row.text"), F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def mask_group(done: Column, group: Column) -> Column:
        # The part of the text that the group reaches over, so that each step looks at little text.
        end = F.greatest(done["at"], F.coalesce(F.array_max(F.transform(group, lambda s: s["end"])), done["at"]))
        part, after = F.left(done["rest"], (end - done["at"]).cast("int")), F.substr(done["rest"], (end - done["at"] + 1).cast("int"))

        def mask(inner: Column, span: Column) -> Column:
            gap = F.substr(inner["part"], (inner["at"] - done["at"] + 1).cast("int"),
                           F.greatest(span["start"] - inner["at"], F.lit(0)).cast("int"))
            hidden = F.concat(inner["out"], gap, F.get(kinds, span["kind"]))
            return F.struct(F.greatest(inner["at"], span["end"]).alias("at"), inner["part"].alias("part"),
                            F.when(span["start"] < inner["at"], inner["out"]).otherwise(hidden).alias("out"))

        start = F.struct(done["at"].alias("at"), part.alias("part"), F.lit("").alias("out"))
        out = F.array_append(done["out"], F.aggregate(group, start, mask, lambda inner: inner["out"]))
        return F.struct(end.alias("at"), after.alias("rest"), out.alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), text.alias("rest"), F.array().cast("array<string>").alias("out"))
    masked = F.aggregate(_in_groups(F.col("spans")), start, mask_group,
                         lambda done: F.concat(F.array_join(done["out"], ""), done["rest"]))
    changed = rows.join(found, same, "left").select(
        F.col("row").withField("text", F.when(F.col("spans").isNull(), text).otherwise(masked)).alias("row"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("row", F.col("row").withField("n_chars", F.char_length("row.text").cast("long")))
    return changed.select("row.*")
