"""Personal data: strict patterns, and wider ones judged by boosted trees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from lintab.llm.boosting import BoostedTrees, Cell, least_margins
from lintab.llm.tables import let, saved

#: Share of strictly valid spans that a kind's proposals must reach, on held-out documents, from the threshold on.
PRECISION = 0.95

_MAIL, _DOMAIN = "A-Za-z0-9._%+-", r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``strict`` finds spans that ``valid`` confirms.  ``wide`` proposes more of
    them, in freer spellings; whatever ``strict`` finds lies within a proposal.
    ``has`` is a cheap test for texts worth searching.  All patterns read a text
    in time linear in its length: a match starts where a stretch of its
    characters starts, or where the match before ended.
    """

    name: str
    strict: str
    wide: str
    has: str

    def valid(self, span: Column) -> Column:
        size = F.char_length(_digits(span))
        return {
            "email": F.lit(True),
            "ip": span.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
            "card": size.between(16, 19) & F.call_function("luhn_check", _digits(span)),
            "phone": size.between(8, 15),
        }[self.name]


KINDS = [
    Kind("email", rf"(?:(?<![{_MAIL}])|\G)[{_MAIL}]++@{_DOMAIN}", r"(?<!\S)(?:(?!@|[(\[]at[)\]])\S)*+ ?(?:@|[(\[]at[)\]]) ?\S++", "@|[(\\[]at[)\\]]"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"(?<![0-9])[0-9]++(?: ?[.,] ?[0-9]++){3}", "[0-9]"),
    Kind("card", "[0-9](?:[ -]?[0-9])++", "[0-9](?:[ .-]?[0-9]){11,}+", "[0-9]"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"[+(]{0,2}[0-9](?:[ ().-]{0,99}[0-9]){6,}+", "[0-9]"),
]

#: Words before a span that hint at phones, cards, mail, machines and other numbers.
_CUES = [
    r"\b(?:tel|phone|call|fax|mobil)", r"\b(?:card|visa|konto|account|credit)", r"\b(?:e-?mail|contact|write)", r"\b(?:ip|host|server|login)\b",
    r"(?:\b(?:order|invoice|version|isbn|token|key|hash|id|no|nr)\b|[=#$€])",
]
_FEATURES = ["kind", "digits", "groups", "separator", "before", "after", "cue"]
#: Upper ends of the classes of digit counts.
_SIZES = [0, 6, 7, 9, 10, 11, 12, 15, 16, 19]


def _first_of(tests: list[Column]) -> Column:
    """The number of the first test that holds, from 1; 0 if none does."""
    return F.coalesce(*[F.when(test, i) for i, test in enumerate(tests, 1)], F.lit(0))


def _beside(character: Column) -> Column:
    return _first_of([character.rlike(r"^\s$"), character.rlike(r"^[\p{L}_]$"), character.rlike("^[0-9]$"), character != ""])


def _starts(gaps: Column, found: Column) -> Column:
    """Where each match starts, from the stretches between them.  Parts of 256 keep the work linear for very many matches."""
    steps = F.transform(found, lambda match, i: F.struct(F.char_length(F.get(gaps, i)).cast("long").alias("gap"), F.char_length(match).cast("long").alias("size")))
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<array<long>>").alias("full"), F.array().cast("array<long>").alias("part"))

    def add(now: Column, step: Column) -> Column:
        start, filled = F.array(now["at"] + step["gap"]), F.size(now["part"]) >= 256
        return F.struct(
            (now["at"] + step["gap"] + step["size"]).alias("at"),
            F.when(filled, F.concat(now["full"], F.array(now["part"]))).otherwise(now["full"]).alias("full"),
            F.when(filled, start).otherwise(F.concat(now["part"], start)).alias("part"),
        )

    return F.aggregate(steps, zero, add, lambda now: F.flatten(F.concat(now["full"], F.array(now["part"]))))


def _matches(text: Column, kind: Kind, pattern: str, describe) -> Column:
    """``describe(match, start, text before, text after)`` of every leftmost non-overlapping match, in order; null for texts without any."""

    def placed(gaps: Column, found: Column) -> Column:
        return let(_starts(gaps, found), lambda starts: F.transform(found, lambda match, i: describe(match, F.get(starts, i), F.get(gaps, i), F.get(gaps, i + 1))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(kind.has), let(found, lambda found: F.when(F.size(found) > 0, let(F.split(text, pattern), lambda gaps: placed(gaps, found)))))


def _span(number: int, match: Column, start: Column) -> list[Column]:
    return [F.lit(number).alias("kind"), start.alias("start"), (start + F.char_length(match)).alias("end")]


def _strict_spans(text: Column, number: int) -> Column:
    kind = KINDS[number]
    spans = _matches(text, kind, kind.strict, lambda match, start, *_: F.struct(*_span(number, match, start), kind.valid(match).alias("valid")))
    return F.transform(F.filter(spans, lambda span: span["valid"]), lambda span: F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end")))


def _proposals(text: Column, number: int) -> Column:
    """The wide pattern's spans with their features, and whether a strict one lies within."""
    kind = KINDS[number]

    def describe(match: Column, start: Column, before: Column, after: Column) -> Column:
        near = F.lower(F.right(before, F.lit(30)))
        size = F.char_length(_digits(match))
        between = F.regexp_replace(match, "[^ ().-]", "")
        return F.struct(
            *_span(number, match, start),
            F.exists(F.regexp_extract_all(match, F.lit(kind.strict), F.lit(0)), kind.valid).alias("valid"),
            _first_of([size <= most for most in _SIZES]).alias("digits"),
            F.least(F.size(F.split(match, "[^0-9]+")), F.lit(6)).alias("groups"),
            _first_of([between == "", between.rlike("^ +$"), between.rlike("^-+$"), between.rlike(r"^\.+$")]).alias("separator"),
            _beside(F.right(before, F.lit(1))).alias("before"),
            _beside(F.left(after, F.lit(1))).alias("after"),
            _first_of([near.rlike(cue) for cue in _CUES]).alias("cue"),
        )

    return _matches(text, kind, kind.wide, describe)


def _joined(arrays: list[Column]) -> Column:
    """One array of all that aren't null."""
    return F.flatten(F.filter(F.array(*arrays), lambda spans: spans.isNotNull()))


def _cells(found: DataFrame, held_out: Column) -> list[Cell]:
    """Counts of all proposals by their features; at most some 100,000 combinations exist."""
    proposals = found.where(held_out).select(F.explode("proposals").alias("p")).select("p.*")
    counted = proposals.groupBy(*_FEATURES).agg(F.count("*").alias("n"), F.count_if("valid").alias("positive"))
    return [(tuple(row[:-2]), row["n"], row["positive"]) for row in counted.collect()]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, strict, added`` of every row: spans ``kind, start, end`` of personal data, in code points, by kind (its number in ``KINDS``) and start.

    ``strict`` are the spans of the strict patterns.  Wider patterns propose
    spans in freer spellings, which may overlap.  Boosted trees learn from all
    proposals how spans that hold strictly valid data look, by format and
    surroundings; each kind's threshold is set on a quarter of the documents that
    they didn't learn from.  ``added`` are the proposals above it without a strict
    span in them, such as a card number with one wrong digit.

    Null texts count as empty.  Repeated rows are searched one by one.  An empty
    table gives an empty result.  Other columns aren't read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    numbers = range(len(KINDS))
    searched = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    strict, proposals = _joined([_strict_spans(F.col("text"), k) for k in numbers]), _joined([_proposals(F.col("text"), k) for k in numbers])
    found = saved(searched.select("doc_id", strict.alias("strict"), proposals.alias("proposals")), "personal")

    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = BoostedTrees.fit(_cells(found, ~held_out))
    least = least_margins(model, _cells(found, held_out), _FEATURES.index("kind"), PRECISION)

    def private(p: Column) -> Column:
        above = F.coalesce(*[F.when(p["kind"] == kind, F.lit(margin)) for kind, margin in least.items()], F.lit(float("inf")))
        return ~p["valid"] & (model.margin_column(lambda i: p[_FEATURES[i]]) >= above)

    added = F.transform(F.filter("proposals", private), lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    return found.select("doc_id", "strict", added.alias("added"))
