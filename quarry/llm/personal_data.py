r"""Personal data in text: patterns propose spans, checks confirm them, nearby words weigh in.

Everything runs as DataFrame functions.  Spans of one kind are the leftmost
matches of its pattern that don't overlap; a match that fails its check is
dropped and its text isn't searched again.

======= =====================================================  =====================
kind    proposed by                                            confirmed by
======= =====================================================  =====================
email   name, ``@`` and a dotted domain
ip      four dotted numbers                                    numbers up to 255
card    digits with single spaces or hyphens                   13 to 19 digits, Luhn
phone   ``+`` and digits with spaces, dots, hyphens, brackets  9 to 15 digits
iban    country, two check digits, 11 to 30 letters or digits  remainder 1 of 97
ssn     three, two and four digits with hyphens                context
secret  20 or more letters and digits, both kinds              context
======= =====================================================  =====================

The first four kinds count with or without context.  The others need a score of
``LEAST_SCORE``, which a confirmed checksum or a telling word in the text around
them gives.  Matches of the same kind and what separates them in a list take up
no room there, so that one label counts for a whole list.  Null and empty texts
have no spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.running import running
from quarry.workspace import read_table

LEAST_SCORE = 0.5

#: Characters on either side of a span that are searched for telling words, and what such a word adds to the score.
CONTEXT, CONTEXT_SCORE = 40, 0.4

#: What separates the entries of a list.
LIST_GAP = r"^\P{L}{0,10}\z"

_SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"

#: Characters of the pieces that a text is cut into before masking, as a power of two.
_PIECE_BITS = 10

_BYTE_VALUE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(hit: Column) -> Column:
    return F.length(_digits(hit)).between(13, 19) & F.call_function("luhn_check", _digits(hit))


def _mod_97(hit: Column) -> Column:
    """The number that an IBAN spells, with letters as 10 to 35, leaves 1 when divided by 97."""
    code = F.regexp_replace(hit, " ", "")
    turned = F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4)))
    value = lambda c: F.when(c < "A", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (rest * F.when(c < "A", 10).otherwise(100) + value(c)) % 97
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c))) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of span.  ``hint`` is a cheap pattern without which a text has no match.

    Patterns begin where the last match ended or where a run of their first
    characters begins, and never give characters back, so that a long run
    costs no more than its length.
    """

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    words: str
    score: float


_ALWAYS = lambda hit: F.lit(True)

BASE_KINDS = [
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _ALWAYS, "mail|contact|write", 0.6),
    Kind("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", lambda hit: hit.rlike(rf"^{_BYTE_VALUE}(?:\.{_BYTE_VALUE}){{3}}$"), "address|host|server|login", 0.5),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12}", r"[0-9](?:[\x20-]?[0-9])++", _luhn, "card|visa|master|credit|pay", 0.6),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: F.length(_digits(hit)).between(9, 15), "phone|call|mobile|tel|fax", 0.5),
]
ADDED_KINDS = [
    Kind("iban", r"[A-Z]{2}[0-9]{2}", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+\b", _mod_97, "iban|account|bank", 0.6),
    Kind("ssn", r"[0-9]{3}-[0-9]{2}-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _ALWAYS, "ssn|social|security|tax", 0.2),
    Kind("secret", r"[A-Za-z0-9]{20}", r"(?<![A-Za-z0-9])[A-Za-z0-9]{20,}+", lambda hit: hit.rlike("[0-9]") & hit.rlike("[A-Za-z]"), "key|token|secret|password|passwd", 0.2),
]


def _context(gap: Column) -> Column:
    """Both ends of what lies between two matches; nothing of what separates them in a list."""
    words = F.when(gap.rlike(LIST_GAP), "").otherwise(gap)
    return F.struct(F.left(words, F.lit(CONTEXT)).alias("head"), F.right(words, F.lit(CONTEXT)).alias("tail"))


def _spans(kind: Kind, added: bool, hits: Column, gaps: Column, ends: Column, words: Column, told: Column) -> Column:
    """The confirmed matches of one kind (``hits``), in order; null if there are none.

    ``ends`` are the ends of the matches before each gap, ``words`` the contexts
    with text in them, and ``told`` how many of those lie before each gap.
    """

    def span(hit: Column, i: Column) -> Column:
        # Every entry of ``words`` has a character, so ``CONTEXT`` of them always fill the context.
        seen = F.get(told, i + 1).cast("int")
        places = F.sequence(F.lit(0), F.lit(CONTEXT - 1))
        before = F.right(F.array_join(F.transform(places, lambda k: F.get(words, seen - CONTEXT + k)["tail"]), ""), F.lit(CONTEXT))
        after = F.left(F.array_join(F.transform(places, lambda k: F.get(words, seen + k)["head"]), ""), F.lit(CONTEXT))
        near = F.lower(F.concat_ws(" ", before, after)).rlike(kind.words)
        score = F.lit(kind.score) + F.when(near, F.lit(CONTEXT_SCORE)).otherwise(F.lit(0.0))
        start = F.get(ends, i) + F.length(F.get(gaps, i))
        return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(hit)).alias("end"), score.alias("score"), hit.alias("hit"))

    good = lambda s: kind.valid(s["hit"]) & (s["score"] >= LEAST_SCORE) if added else kind.valid(s["hit"])
    return F.transform(F.filter(F.transform(hits, span), good), lambda s: F.struct(*(s[n].alias(n) for n in ("kind", "start", "end", "score"))))


def find_spans(docs: DataFrame, text: str = "text", output: str = "found") -> DataFrame:
    """``docs`` with a struct column ``output``: the spans of each kind.  An input column of that name is replaced.

    Offsets count code points.  Splitting a text by a pattern gives what lies
    between its matches, so the lengths of both add up to the offsets.
    """
    body = F.coalesce(docs[text], F.lit(""))
    kinds = [(k, False) for k in BASE_KINDS] + [(k, True) for k in ADDED_KINDS]
    part = lambda kind, name: f"__{kind.name}_{name}"

    def hits(kind: Kind) -> Column:
        some = F.contains(body, F.lit("@")) if kind.hint == "@" else body.rlike(kind.hint)
        return F.when(some, F.regexp_extract_all(body, F.lit(kind.pattern), F.lit(0)))

    steps = [
        ("hits", hits),
        ("gaps", lambda k: F.when(F.size(part(k, "hits")) > 0, F.split(body, k.pattern, -1))),
        ("context", lambda k: F.transform(part(k, "gaps"), _context)),
        ("ends", lambda k: running(F.zip_with(part(k, "gaps"), part(k, "hits"), lambda gap, hit: F.length(gap) + F.coalesce(F.length(hit), F.lit(0))))),
        ("words", lambda k: F.filter(part(k, "context"), lambda w: w["head"] != "")),
        ("told", lambda k: running(F.transform(part(k, "context"), lambda w: (w["head"] != "").cast("int")))),
    ]
    frame = docs
    for name, step in steps:
        frame = frame.withColumns({part(k, name): step(k) for k, _ in kinds})
    parts = ("hits", "gaps", "ends", "words", "told")
    spans = {k.name: F.when(F.col(part(k, "gaps")).isNotNull(), _spans(k, added, *(F.col(part(k, p)) for p in parts))) for k, added in kinds}
    found = F.struct(*(F.coalesce(s, F.array().cast(_SPANS)).alias(n) for n, s in spans.items()))
    return frame.withColumn(output, found).drop(*(part(k, name) for k, _ in kinds for name, _ in steps))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; spans that overlap become one, named for the first."""
    names = [k.name for k in BASE_KINDS + ADDED_KINDS]
    spans = F.array_sort(F.transform(F.concat(*(F.col("__found")[n] for n in names)), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    some = F.size("__spans") > 0
    frame = find_spans(docs, text, "__found").withColumn("__spans", spans).withColumns({
        "__ends": F.when(some, running(F.transform("__spans", lambda s: s["end"]), F.greatest)),
        "__pieces": F.when(some, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << _PIECE_BITS}}}"), F.lit(0))),
    })

    def cut(start: Column, end: Column) -> Column:
        # Finding a character counts from the start of a string, so only the pieces around it are searched.
        first, last = (F.shiftright(x, _PIECE_BITS).cast("int") for x in (start, end))
        inside = start.bitwiseAND((1 << _PIECE_BITS) - 1).cast("int")
        return F.substr(F.array_join(F.slice("__pieces", first + 1, last - first + 1), ""), inside + 1, (end - start).cast("int"))

    def written(s: Column, i: Column) -> Column:
        done = F.get("__ends", i)
        return F.when(s["start"] >= done, F.concat(cut(done, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")

    rest = cut(F.get("__ends", F.size("__spans")), F.length(text).cast("bigint"))
    masked = F.concat(F.array_join(F.transform("__spans", written), ""), rest)
    return frame.withColumn(text, F.when(some, masked).otherwise(F.col(text))).select(docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and a list of the personal data in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_spans(docs).drop("text")
    base = [F.col("found")[k.name] for k in BASE_KINDS]
    added = [F.col("found")[k.name] for k in ADDED_KINDS]
    return found.select(
        "doc_id",
        *(F.size(F.col("found")[k.name]).cast("long").alias(f"n_{k.name}") for k in BASE_KINDS),
        F.sha2(listed(F.concat(*base)).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat(*base, *added)).alias("spans"),
    )
