"""Personal data by pattern, and by the contexts in which it stands.

Four kinds are recognised by their form: email addresses, IP addresses,
payment cards and phone numbers.  They are the seeds of a bootstrap: the word
in front of a seed is a context, and words or runs of words with digits in the
same contexts are candidates.  Contexts and candidates form a graph whose scores are passed
back and forth a few times: a context is as good as the share of its
occurrences that personal data follows, a candidate as its best context.
Candidates in contexts of high confidence are reported with the context's
kind, and so are words without digits in contexts of email addresses.  Nothing
is learnt from the latter, as common words follow every context.

All steps are DataFrame expressions.  Positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import screened, stored

KINDS = ("email", "ip", "card", "phone")
# The forms, written so that a text is read once whatever its length: a match
# starts where a run of its first characters starts, or where the last ended.
# IP addresses begin with the digit itself, which rules out most positions at once.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A word with a digit, and the groups of digits that single spaces, brackets or
# hyphens join to it.
WITH_DIGITS = (r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
               r"(?:(?<=[0-9()-]) (?:[()-]++ )?+[()-]*+[0-9]++(?!\p{L})\S*+)*+")
# Where a word starts behind white space, and the characters of ``\s``.
WORD_START, BLANKS = r"(?<=\s)(?=\S)", " \t\n\x0b\f\r"
# Scores are passed this often; a context needs this many different
# followers and this share of its occurrences.
ROUNDS = 3
MIN_FOLLOWERS = 5
MIN_CONFIDENCE = 0.7
# Lengths summed at once.
BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _context(gap: Column) -> Column:
    """The last word of ``gap`` in lower case, looked for from the end; empty if there is none."""
    return F.lower(F.regexp_extract(gap, r"(?s)\A.*(?<!\S)(\S++)\s*+\z", 1))


def occurrences(text: Column, form: str, sign: Column) -> Column:
    """Every match of ``form`` as a struct of start, end, text and context.

    Only texts with ``sign``, a quick test that every text with a match passes, are searched.
    The context is the last word since the match before, in lower case, or empty.
    The parts between the matches give the positions.  Their lengths are
    summed in blocks, so that texts with very many matches stay cheap.
    """
    none = F.array().cast("array<struct<start:int,end:int,text:string,context:string>>")

    def placed(found: Column) -> Column:
        parts = let(F.split(text, form, -1), lambda gaps: F.struct(
            gaps.alias("gaps"), F.zip_with(F.slice(gaps, 1, F.size(found)), found,
                                           lambda g, m: F.length(g) + F.length(m)).alias("sizes")))
        summed = let(parts, lambda p: F.struct(
            p["gaps"].alias("gaps"), p["sizes"].alias("sizes"),
            F.transform(F.sequence(F.lit(0), F.floor(F.size(found) / BLOCK).cast("int")),
                        lambda b: _total(F.slice(p["sizes"], b * BLOCK + 1, BLOCK))).alias("blocks")))
        return let(summed, lambda p: F.transform(found, lambda m, i: let(
            _total(F.slice(p["blocks"], 1, F.floor(i / BLOCK).cast("int")))
            + _total(F.slice(p["sizes"], i - i % BLOCK + 1, i % BLOCK)) + F.length(p["gaps"][i]),
            lambda start: F.struct(start.alias("start"), (start + F.length(m)).alias("end"),
                                   m.alias("text"), _context(p["gaps"][i]).alias("context")))))

    return F.when(sign, let(F.regexp_extract_all(text, F.lit(form), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, placed(found)).otherwise(none))).otherwise(none)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(number: Column) -> Column:
    """Whether a number of up to 19 digits has a correct check digit."""
    digit = lambda i: F.substring(F.reverse(number), i, F.lit(1)).cast("int")
    value = lambda i: F.when(i % 2 == 1, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0))
    return _total(F.transform(F.sequence(F.lit(1), F.length(number)), value)) % 10 == 0


def valid(kind: str, text: Column) -> Column:
    """The checks beyond a kind's form."""
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda part: (
            F.length(F.regexp_replace(part, "^0+", "")) < 4)
            & (F.right(part, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        number = _digits(text)
        return F.when(F.length(number).between(13, 19), _luhn(number)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(text)).between(9, 15)
    return F.lit(True)


def _row() -> Column:
    """Tells documents apart; rows with the same id and text have the same personal data."""
    return F.struct("doc_id", F.xxhash64("text").alias("print")).alias("row")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def _touching(o: Column) -> Column:
    """The matches of the four kinds that overlap ``o``."""
    return F.filter(F.concat(*KINDS), lambda m: (m["start"] < o["end"]) & (o["start"] < m["end"]))


def _before_matches(o: Column) -> Column:
    """``o`` up to its last word before any match; its text is empty if a match is in the first."""
    first = F.array_min(F.transform(_touching(o), lambda m: m["start"]))
    text = F.when(first.isNull(), o["text"]).otherwise(
        F.regexp_extract(F.left(o["text"], first - o["start"]), r"(?s)^(.*[^ -]) ", 1))
    return let(text, lambda t: F.struct(o["start"].alias("start"), (o["start"] + F.length(t)).alias("end"),
                                        t.alias("text"), o["context"].alias("context")))


def mentions(docs: DataFrame) -> DataFrame:
    """(doc_id, row, email, ip, card, phone, others) of every document.

    ``others`` are candidates with digits, without any match of the four kinds.
    Null texts count as empty; columns besides doc_id and text are ignored.
    """
    text, digits = F.col("text"), F.col("digits")
    signs = {"email": text.contains("@"), "ip": digits, "card": digits, "phone": text.contains("+")}
    known = _texts(docs).withColumn("digits", text.rlike("[0-9]")).select(
        "doc_id", _row(),
        *[F.filter(occurrences(text, FORMS[k], signs[k]), lambda m: valid(k, m["text"])).alias(k)
          for k in KINDS], occurrences(text, WITH_DIGITS, digits).alias("others"))
    return stored(known, "mentions").withColumn(
        "others", F.filter(F.transform("others", _before_matches), lambda o: o["text"] != ""))


def good_contexts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(context, kind) of the contexts in which words with digits are personal data."""
    named = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("list")) for k in KINDS],
                    F.struct(F.lit(None).cast("string").alias("kind"), F.col("others").alias("list")))
    each = found.select(F.inline(named)).select("kind", F.inline("list"))
    links = stored(each.select("context", "kind", F.col("text").alias("name"))
                   .where("context <> ''").groupBy("context", "kind", "name").agg(F.count("*").alias("n")), "links")
    seeds = stored(links.where("kind is not null").groupBy("context", "kind").agg(
        F.sum("n").alias("seen"), F.count("*").alias("names")), "seeds")
    others = links.where("kind is null").drop("kind")
    # Only contexts that can reach enough followers are counted in the texts.
    wide = stored(links.groupBy("context").agg(F.count("*").alias("names"))
                  .where(F.col("names") >= MIN_FOLLOWERS), "wide")
    words = docs.select(F.explode(F.split("text", r"\s+")).alias("word"))
    near, _ = screened(words.select(F.lower("word").alias("context")), F.xxhash64("context"),
                       wide.select(F.xxhash64("context")))
    totals = stored(near.groupBy("context").agg(F.count("*").alias("total"))
                    .join(wide, "context", "left_semi"), "totals")
    scores = seeds.join(totals, "context").select("context", "kind", "names", (F.col("seen") / F.col("total"))
                                                  .alias("score"))
    for _ in range(ROUNDS):
        belief = (others.join(scores, "context").groupBy("name", "kind").agg(F.max("score").alias("belief")))
        learnt = (others.join(belief, "name").groupBy("context", "kind")
                  .agg(F.sum(F.col("n") * F.col("belief")).alias("seen"), F.count("*").alias("names")))
        scores = stored(seeds.unionByName(learnt).groupBy("context", "kind")
                        .agg(F.sum("seen").alias("seen"), F.sum("names").alias("names"))
                        .join(totals, "context")
                        .select("context", "kind", "names", (F.col("seen") / F.col("total")).alias("score")),
                        "scores")
    return (scores.where((F.col("score") >= MIN_CONFIDENCE) & (F.col("names") >= MIN_FOLLOWERS))
            .groupBy("context").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind")))


def words_after(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """(row, kind, start, end) of the words without digits behind ``contexts`` (context, kind).

    Texts are cut into blocks of words, so that a position is the sum of few lengths.
    """
    length = lambda parts: F.length(F.array_join(parts, ""))
    cut = _texts(docs).select(_row(), F.split("text", WORD_START).alias("parts"))
    sized = cut.select("row", "parts", F.transform(
        F.sequence(F.lit(0), F.floor(F.size("parts") / BLOCK).cast("int")),
        lambda b: length(F.slice("parts", b * BLOCK + 1, BLOCK))).alias("sizes"))
    blocks = sized.select("row", F.inline(F.transform("sizes", lambda _, b: F.struct(
        _total(F.slice("sizes", 1, b)).alias("at"),
        F.slice("parts", b * BLOCK + 1, BLOCK + 1).alias("parts")))))
    words = blocks.select("row", "at", "parts", F.posexplode("parts").alias("i", "word")).where(
        "i < size(parts) - 1").select("row", "at", "parts", "i", F.lower(F.rtrim("word", F.lit(BLANKS))).alias("context"))
    near, _ = screened(words, F.xxhash64("context"), contexts.select(F.xxhash64("context")))
    start = F.col("at") + length(F.slice("parts", 1, F.col("i") + 1))
    return (near.join(contexts, "context")
            .select("row", "kind", start.alias("start"), F.rtrim(F.get("parts", F.col("i") + 1), F.lit(BLANKS)).alias("word"))
            .where(~F.col("word").rlike("[0-9]"))
            .select("row", "kind", "start", (F.col("start") + F.length("word")).alias("end")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, email, ip, card, phone, found) of every document.

    ``found`` holds what contexts revealed, as structs of kind, start and end.
    """
    known = mentions(docs)
    contexts = stored(good_contexts(docs, known), "contexts")
    others = (known.select("row", F.inline("others"))
              .join(contexts, "context").select("row", "kind", "start", "end"))
    found = (others.unionByName(words_after(docs, contexts.where("kind = 'email'"))).groupBy("row")
             .agg(F.collect_set(F.struct("kind", "start", "end")).alias("found")))
    return known.join(stored(found, "found"), "row", "left").select(
        "doc_id", *KINDS, F.filter(F.coalesce("found", F.array().cast(
            "array<struct<kind:string,start:int,end:int>>")), lambda o: F.size(_touching(o)) == 0).alias("found"))


def span_list(with_found: bool) -> Column:
    """``kind:start:end`` of all spans by kind, then start, joined by commas."""
    parts = []
    for kind in KINDS:
        spans = F.transform(kind, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
        if with_found:
            more = F.filter("found", lambda m: m["kind"] == kind)
            spans = F.array_sort(F.concat(spans, F.transform(more, lambda m: F.struct(
                m["start"].alias("start"), m["end"].alias("end")))))
        parts.append(F.transform(spans, lambda m: F.concat_ws(":", F.lit(kind), m["start"], m["end"])))
    return F.array_join(F.concat(*parts), ",")
