"""Finding and redacting credentials in texts, with DataFrame functions only.

Patterns find the secrets that announce themselves. For the others, a window slides over every long run of a
character class, and the run is reported if the Shannon entropy of some window is as high as only random strings
make it. An allow-list then suppresses random-looking strings that are no secrets.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.columns import find_matches, index_range, let, null_to_empty

REDACTION = "[REDACTED]"


@dataclass(frozen=True)
class SecretPattern:
    """A ``value`` of at least ``min_length`` characters after a ``lead``, which is not part of the secret."""

    kind: str
    value: str
    min_length: int
    lead: str = ""


@dataclass(frozen=True)
class CharacterClass:
    """A run of the ASCII ``alphabet`` is secret if some ``window`` of it has ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        6,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 24),
)

# Each threshold lies a little below the mean entropy of a random window, which is short of log2 of the alphabet.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.1),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.7),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.85
    ),
    CharacterClass("entropy_base36", string.ascii_lowercase + string.digits, 20, 3.4),
)

# Strings of high entropy that are no secrets. An entry may match anywhere in the candidate.
ALLOW_LIST = (
    # UUIDs
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Numbers, and words or names in one case with only separators between them
    r"^([0-9+/_-]+|[A-Z]?[a-z+/_-]+|[A-Z+/_-]+)$",
    # Identifiers, paths and slugs: real words, with numbers only on their own or at the end of one
    r"^(?:[A-Za-z][a-z]++|\d++(?![A-Za-z])|[/_-])++$",
    # Placeholders and spelled-out alphabets
    r"(?i)example|placeholder|abcdefgh|01234567",
    # Subresource integrity hashes, which are public
    r"^sha(256|384|512)-",
)

# A long run is scanned in overlapping stretches, up to the first random one.
_WINDOW_BATCH_SIZE = 256
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


@dataclass(frozen=True)
class SecretScanner:
    """What to look for. The allow-list applies to entropy findings only, never to those of a pattern."""

    patterns: Sequence[SecretPattern] = PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def spans(self, text: Column, with_leads: bool = True) -> Column:
        """The ``kind``, ``start`` and ``end`` of every secret, in code points from 0 with the end exclusive.

        They are ordered by start, then by kind as listed. Spans of different kinds may overlap. The span of a pattern
        is its whole match, such as ``token = abcdef``, or without ``with_leads`` only the value.
        """
        text = null_to_empty(text)
        by_pattern = [
            _pattern_spans(text, pattern, rank, with_leads)
            for rank, pattern in enumerate(self.patterns)
        ]
        by_entropy = [self._entropy_spans(text)] if self.classes else []
        found = F.sort_array(F.concat(F.array().cast(_SPANS), *by_pattern, *by_entropy))
        return F.transform(
            found,
            lambda span: F.struct(
                *[span[name].alias(name) for name in ("kind", "start", "end")]
            ),
        )

    def _entropy_spans(self, text: Column) -> Column:
        """One pass finds the candidates of all classes. Each is reported under the first class that flags any of it."""

        def is_allowed(candidate: Column) -> Column:
            return F.array_contains(
                F.array(F.lit(False), *map(candidate.rlike, self.allow_list)), True
            )

        def judged(candidate: Column) -> Column:
            verdicts = [
                F.when(
                    _has_high_entropy_run(candidate["match"], characters, is_allowed),
                    _span(candidate["start"], rank, candidate["end"], characters.kind),
                )
                for rank, characters in enumerate(self.classes, len(self.patterns))
            ]
            return F.when(~is_allowed(candidate["match"]), F.coalesce(*verdicts))

        any_class = "".join(characters.alphabet for characters in self.classes)
        candidates = find_matches(
            text,
            _alphabet_run_pattern(
                any_class, min(characters.window for characters in self.classes)
            ),
        )
        return F.array_compact(F.transform(candidates, judged))

    def redacted(self, text: Column, replacement: str = REDACTION) -> Column:
        """``text`` with each secret, or run of overlapping ones, replaced. Leads stay, and null stays null."""

        def rewritten(spans: Column) -> Column:
            return F.when(F.size(spans) == 0, text).otherwise(
                F.array_join(
                    _extract_ranges(text, _uncovered_ranges(spans, text)), replacement
                )
            )

        return let(self.spans(text, with_leads=False), rewritten)


def _span(start: Column, rank: int, end: Column, kind: str) -> Column:
    return F.struct(
        start.alias("start"),
        F.lit(rank).alias("rank"),
        end.alias("end"),
        F.lit(kind).alias("kind"),
    )


def _pattern_spans(
    text: Column, pattern: SecretPattern, rank: int, with_lead: bool
) -> Column:
    def span(found: Column) -> Column:
        value_start = found["start"] + F.length(
            F.regexp_extract(found["match"], f"^(?:{pattern.lead})", 0)
        )
        start = found["start"] if with_lead else value_start
        return F.when(
            found["end"] - value_start >= pattern.min_length,
            _span(start, rank, found["end"], pattern.kind),
        )

    return F.array_compact(
        F.transform(find_matches(text, pattern.lead + pattern.value), span)
    )


def _alphabet_run_pattern(alphabet: str, min_length: int) -> str:
    listed = "".join(
        character if character.isalnum() else f"\\{character}"
        for character in sorted(set(alphabet))
    )
    return f"[{listed}]{{{min_length},}}"


def _has_high_entropy_run(
    candidate: Column,
    characters: CharacterClass,
    is_allowed: Callable[[Column], Column],
) -> Column:
    alphabet = characters.alphabet
    window = characters.window
    min_bits = characters.min_bits

    def is_random(run: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.length(run) - window + 1, F.lit(_WINDOW_BATCH_SIZE)
        )
        stretches = F.transform(
            starts,
            lambda start: F.substring(run, start, _WINDOW_BATCH_SIZE + window - 1),
        )
        return F.exists(
            stretches,
            lambda one: peak_entropy(one.cast("string"), alphabet, window) >= min_bits,
        )

    runs = F.regexp_extract_all(
        candidate, F.lit(_alphabet_run_pattern(alphabet, window)), 0
    )
    return F.exists(
        F.filter(runs, lambda run: ~is_allowed(run)).cast("array<binary>"), is_random
    )


def peak_entropy(run: Column, alphabet: str, window: int) -> Column:
    """The highest entropy, in bits per character, of any ``window`` consecutive characters of ``run``.

    With counts c, a window's entropy is log2(window) - sum(c * log2(c)) / window. A step changes two counts, that
    of the character which enters and that of the one which leaves, and the sum by what those two changes add.
    ``run`` must consist of ``alphabet``. If it is shorter than the window, the result is null.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 2)]
    gain = F.lit([terms[count + 1] - terms[count] for count in range(window + 1)])

    def state(counts: Column, total: Column, least: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), least.alias("least")
        )

    def slide(symbols: Column) -> Column:
        def step(before: Column, place: Column) -> Column:
            counts = before["counts"]
            entering = symbols[place]
            leaving = F.get(symbols, place - window)
            lost = F.when(place >= window, gain[counts[leaving] - 1]).otherwise(0.0)
            total = before["total"] + gain[counts[entering]] - lost
            updated = F.transform(
                counts,
                lambda n, symbol: F.when(symbol == entering, n + 1)
                .when(symbol == leaving, n - 1)
                .otherwise(n),
            )
            least = F.when(place >= window - 1, F.least(before["least"], total))
            return F.when(entering == leaving, before).otherwise(
                state(updated, total, least)
            )

        empty = state(F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(None))
        initial = empty.cast("struct<counts:array<int>,total:double,least:double>")
        return F.aggregate(index_range(F.size(symbols)), initial, step)["least"]

    numbered = F.transform(
        F.split(run, ""), lambda character: F.position(character, F.lit(alphabet)) - 1
    )
    return math.log2(window) - let(numbered, slide) / window


def _uncovered_ranges(spans: Column, text: Column) -> Column:
    """The ranges around the spans. With starts and ends sorted apart, there is a gap where n have ended of n begun."""
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(spans["start"], F.length(text))
    ranges = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(ranges, lambda gap: gap["start"] <= gap["end"])


def _extract_ranges(text: Column, ranges: Column) -> Column:
    """The given ranges of ``text``. In a fixed-width encoding each is found at once, not by counting from the start."""
    # The decoder drops a leading byte order mark, so it is given one that is not the text's own.
    mark = F.lit("\ufeff".encode("utf-32-be"))

    def pieces(wide: Column) -> Column:
        def piece(part: Column) -> Column:
            encoded = wide.substr(
                4 * part["start"] + 1, 4 * (part["end"] - part["start"])
            )
            return F.decode(F.concat(mark, encoded), "UTF-32")

        return F.transform(ranges, piece)

    return let(F.encode(text, "UTF-32"), pieces)


def find_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """``doc_id`` and the ``spans`` of the secrets in every whole text, in one pass and without a shuffle.

    A null or empty text has none. Each row is scanned on its own, whatever its id and however often it is repeated.
    Other columns are ignored, and an empty table gives an empty one.
    """
    # The generator keeps later steps from copying the scan into each of their expressions.
    return documents.select(
        "doc_id", F.explode(F.array(scanner.spans(F.col("text")))).alias("spans")
    )


def redact_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """All rows and columns of ``documents``, with the secrets in ``text`` replaced.

    Where a text changes, ``n_chars`` follows it if there is such a column. Every other value stays as it is,
    null texts and repeated rows included.
    """
    scanned = documents.select(
        F.struct("*").alias("row"),
        F.explode(F.array(scanner.redacted(F.col("text")))).alias("redacted"),
    )
    row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in documents.columns:
        recounted = F.length("redacted").cast(documents.schema["n_chars"].dataType)
        is_changed = F.col("redacted") != F.col("row.text")
        row = row.withField(
            "n_chars", F.when(is_changed, recounted).otherwise(F.col("row.n_chars"))
        )
    return scanned.select(row.alias("row")).select("row.*")
