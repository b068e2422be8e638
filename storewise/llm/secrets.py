"""Credentials in text: known patterns, and strings of unusually high entropy.

Everything is a Spark SQL expression. Pattern matches get their positions from the lengths of the
text between them. For the rest, a window slides over each long candidate string; the counts of its
characters are updated by the one that enters and the one that leaves, and with them the entropy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.llm.rows import column, packed, unpacked


@dataclass(frozen=True)
class Pattern:
    """A kind of secret: the matches of ``regex`` whose group ``group`` has ``least`` characters."""

    kind: str
    regex: str
    group: int
    least: int


KNOWN = (
    Pattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    # a run of these characters matches as a whole or not at all, so the least length can be in the pattern
    Pattern("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    Pattern("hex", "[0-9a-f]{24,}", 0, 24),
)


@dataclass(frozen=True)
class CharacterClass:
    """Strings of one alphabet, and the entropy in bits from which a window of them looks random."""

    kind: str
    regex: str
    alphabet: str
    least_bits: float


WINDOW = 16
#: Characters that a candidate has at least.
SHORTEST = 20
#: Longer alphabets later: a string belongs to the first class that holds all its characters. About 99 of 100 random
#: strings of the shortest length reach the entropy of their class, and more of longer ones.
CLASSES = (
    CharacterClass("upper hex", "[A-F0-9]+", "ABCDEF0123456789", 2.85),
    CharacterClass("lower hex", "[a-f0-9]+", "abcdef0123456789", 2.85),
    CharacterClass("upper", "[A-Z0-9]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 3.3),
    CharacterClass("lower", "[a-z0-9]+", "abcdefghijklmnopqrstuvwxyz0123456789", 3.3),
    CharacterClass(
        "base64",
        "[A-Za-z0-9+/_=-]+",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-",
        3.45,
    ),
)
#: Candidates have digits and letters; words and numbers alone are no candidates.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{%d,}+" % SHORTEST
)
#: Random-looking strings that are no secrets: words before numbers, UUIDs, paths, dates with names, inline images.
ALLOWED = (
    "^[A-Za-z]*+[0-9]*+([+/_=-][A-Za-z]*+[0-9]*+)*+$",
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "^/?([a-z0-9_-]{1,20}/)+[a-z0-9_-]*$",
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}[-_]",
    "^(/9j/|iVBORw0KGgo|R0lGOD)",
)

_SPANS = "array<struct<start:int,kind:int,end:int,name:string>>"


def _placed(matches: str, gaps: str, keep: str, kind: str, name: str) -> str:
    """Spans of the matches that ``keep`` accepts; ``gaps`` is the text before each match and after all."""
    return f"""
    if(size({matches}) = 0, cast(array() as {_SPANS}), aggregate(
      sequence(0, size({matches}) - 1),
      named_struct('at', 0, 'spans', cast(array() as {_SPANS})),
      (a, i) -> named_struct(
        'at', a.at + length({gaps}[i]) + length({matches}[i]),
        'spans', if({keep}, concat(a.spans, array(named_struct(
          'start', a.at + length({gaps}[i]), 'kind', {kind},
          'end', a.at + length({gaps}[i]) + length({matches}[i]), 'name', {name}))), a.spans)),
      a -> a.spans))"""


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _high_entropy(candidate: str, of: CharacterClass) -> str:
    """Whether any window of the candidate reaches the entropy of its class.

    With counts ``c`` in a window of ``w`` characters, the entropy is ``log2(w) - sum(c log2 c) / w``.
    """
    size = len(of.alphabet)
    terms = "array(0D" + "".join(f", {c} * log2({c}D)" for c in range(1, WINDOW + 2)) + ")"
    return f"""
    aggregate(
      sequence(1, length({candidate})),
      named_struct('codes', transform(split({candidate}, ''), c -> locate(c, '{of.alphabet}')),
                   'terms', {terms}, 'counts', array_repeat(0, {size}), 'sum', 0D, 'least', 1e9D),
      (a, i) -> named_struct(
        'codes', a.codes, 'terms', a.terms,
        'counts', transform(a.counts, (n, k) -> n + int(k + 1 = a.codes[i - 1])
                                                  - int(i > {WINDOW} and k + 1 = a.codes[greatest(i - {WINDOW + 1}, 0)])),
        'sum', a.sum + if(i > {WINDOW} and a.codes[greatest(i - {WINDOW + 1}, 0)] = a.codes[i - 1], 0D,
            a.terms[a.counts[a.codes[i - 1] - 1] + 1] - a.terms[a.counts[a.codes[i - 1] - 1]]
            + if(i > {WINDOW},
                 a.terms[a.counts[a.codes[greatest(i - {WINDOW + 1}, 0)] - 1] - 1]
                 - a.terms[a.counts[a.codes[greatest(i - {WINDOW + 1}, 0)] - 1]], 0D)),
        'least', if(i > {WINDOW}, least(a.least, a.sum), a.least)),
      a -> log2({WINDOW}D) - least(a.least, a.sum) / {WINDOW} >= {of.least_bits}D)"""


def _is_random(candidate: str) -> str:
    allowed = " or ".join(f"{candidate} rlike {_quoted(p)}" for p in ALLOWED)
    classes = " ".join(
        f"when {candidate} rlike {_quoted('^' + c.regex + '$')} then {_high_entropy(candidate, c)}" for c in CLASSES
    )
    return f"case when {allowed} then false {classes} else false end"


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: spans (``start``, ``end`` in code points, ``name`` of the kind) in order.

    Matches of a known kind are leftmost and do not overlap each other; different kinds may overlap.
    Spans named ``entropy`` are added where no known kind matches. Null and empty texts have none.
    All rows stay; a column of this name is replaced.
    """
    found = docs.select(packed(docs).alias("row"), F.coalesce(column(docs, "text"), F.lit("")).alias("text"))
    patterns = [(p.kind, p.regex) for p in KNOWN] + [("entropy", CANDIDATE)]
    found = found.select(
        "*", *[F.regexp_extract_all("text", F.lit(regex), F.lit(0)).alias(f"m_{kind}") for kind, regex in patterns]
    )
    found = found.select(
        "row",
        *[f"m_{kind}" for kind, _ in patterns],
        *[
            F.when(F.size(f"m_{kind}") > 0, F.split("text", regex, -1)).alias(f"g_{kind}")
            for kind, regex in patterns
        ],
    )
    spans = []
    for rank, p in enumerate(KNOWN):
        value = f"regexp_extract(m_{p.kind}[i], {_quoted(p.regex)}, {p.group})" if p.group else f"m_{p.kind}[i]"
        spans.append(
            F.expr(_placed(f"m_{p.kind}", f"g_{p.kind}", f"length({value}) >= {p.least}", str(rank), f"'{p.kind}'"))
        )
    random = _placed("m_entropy", "g_entropy", _is_random("m_entropy[i]"), str(len(KNOWN)), "'entropy'")
    found = found.select("row", F.concat(*spans).alias("known"), F.expr(random).alias("random"))
    fresh = "filter(random, r -> not exists(known, k -> k.start < r.end and r.start < k.end))"
    secrets = f"""transform(array_sort(concat(known, {fresh})),
                            s -> named_struct('start', s.start, 'end', s.end, 'name', s.name))"""
    return found.select(*unpacked("row", docs.columns, secrets=F.expr(secrets)))


def mask_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mask``; spans that overlap get one mask."""

    def step(done: Column, span: Column) -> Column:
        start, end = span["start"], span["end"]
        fresh = start >= done["at"]
        between = F.substring(text, done["at"] + 1, start - done["at"])
        return F.struct(
            F.greatest(done["at"], end).alias("at"),
            F.when(fresh, F.concat(done["parts"], F.array(between, F.lit(mask)))).otherwise(done["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    masked = F.aggregate(
        secrets,
        start,
        step,
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))),
    )
    return F.when(F.size(secrets) > 0, masked).otherwise(text)
