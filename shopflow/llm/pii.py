"""Find personal data: fixed patterns, then candidates scored by boosted trees.

E-mail addresses, IP addresses, payment cards and international phone numbers
have formats that can be checked, so those that pass are always reported.
Other private strings have none: access tokens, account and identity numbers,
disguised addresses. For them, generators propose every span that might be
one, overlapping ones too. Boosted trees judge each by its format and by the
words around it, and every kind has a threshold of its own.

The trees are fitted to examples made from templates, since no real private
data should be needed for it. Thresholds are set on examples held back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.llm.boosting import BoostedTrees

FIXED_KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# High-recall proposals: they match much that is not private.
PROPOSED_KINDS = {
    "secret": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}",
    "account": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "identity": r"(?<![0-9.-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9-])",
    "contact": r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
# Words that announce each proposed kind.
CUES = {
    "secret": r"token|secret|passw|api.?key|\bkey\b|credential|bearer|auth",
    "account": r"iban|account|konto|cuenta|compte|bank",
    "identity": r"ssn|social|identity|passport|\bid\b|ausweis|tax",
    "contact": r"phone|tel|call|mobile|fax|mail|contact|reach|write to",
}
CONTEXT = 32
EXAMPLES = 6000
LEAST_PRECISION = 0.99

_FIXED = {kind: re.compile(pattern) for kind, pattern in FIXED_KINDS.items()}
_PROPOSED = {kind: re.compile(pattern) for kind, pattern in PROPOSED_KINDS.items()}
_CUES = {kind: re.compile(pattern, re.IGNORECASE) for kind, pattern in CUES.items()}
_DIGIT = re.compile("[0-9]")

# An address is looked for from its @ on, then back over its name. A search from
# the front would start anew at every letter of a text without addresses.
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_AT = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_SPELT_AT = re.compile(r" ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]+(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]+)+")
# Numbers are taken whole, for the same reason; those with three more after dots may be IP addresses.
_NUMBER = re.compile(r"[0-9]++(?P<more>(?:\.[0-9]++){3})?+")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2]) % 10 == -sum(sum(divmod(2 * v, 10)) for v in values[1::2]) % 10


def _valid(kind: str, found: str) -> bool:
    digits = "".join(c for c in found if c in "0123456789")
    return {"email": lambda: True, "ip": lambda: all(len(p) < 4 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in found.split("."))),
            "card": lambda: 13 <= len(digits) <= 19 and passes_luhn(digits),
            "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def _addresses(text: str, rest: re.Pattern) -> Iterator[tuple[int, int]]:
    """Start and end of each address whose part from the @ on is matched by `rest`."""
    last = at = 0
    while found := rest.search(text, at):
        start = found.start()
        while start > last and text[start - 1] in _NAME:
            start -= 1
        if start < found.start():
            yield start, found.end()
            last = at = found.end()
        else:
            at = found.start() + 1


def _places(kind: str, text: str) -> Iterator[tuple[int, int]]:
    if kind == "email":
        return _addresses(text, _AT)
    if kind == "ip":
        return (m.span() for m in _NUMBER.finditer(text) if m["more"])
    return (m.span() for m in _FIXED[kind].finditer(text))


def fixed_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) of checkable formats, by kind, then start."""
    kinds = [*["email"] * ("@" in text), *(["ip", "card", "phone"] if _DIGIT.search(text) else [])]
    return [(kind, a, b) for kind in kinds for a, b in _places(kind, text) if _valid(kind, text[a:b])]


def proposals(text: str) -> list[Span]:
    """Every span that might be private, overlaps included."""
    spelt = [("contact", a, b) for a, b in _addresses(text, _SPELT_AT)] if "(" in text or "[" in text else []
    if not _DIGIT.search(text):
        return spelt
    return [(kind, m.start(), m.end()) for kind, pattern in _PROPOSED.items() for m in pattern.finditer(text)] + spelt


def features(text: str, span: Span) -> list[float]:
    """Format and surroundings of a proposed span as numbers."""
    kind, start, end = span
    found, before = text[start:end], text[max(0, start - CONTEXT):start]
    size = len(found)
    digits, capitals = sum(c.isdigit() for c in found), sum(c.isupper() for c in found)
    letters = sum(c.isalpha() for c in found)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(found, found[1:]))
    checksum = 0
    if kind == "account":
        plain = found.replace(" ", "")
        checksum = int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    return [list(PROPOSED_KINDS).index(kind), size, digits / size, capitals / size, letters / size, changes / size,
            len(set(found)) / size, found.count("-") + found.count("_") + found.count("/"), checksum,
            before[-1:] in ('"', "'", "="), before.rstrip(" \"'")[-1:] in (":", "="), bool(_CUES[kind].search(before))]


def made_up_examples(n: int, seed: int) -> tuple[list[tuple[str, Span]], np.ndarray]:
    """Made-up texts with one proposed span each, and whether it is private.

    Private ones are random strings of the kind, mostly announced by a cue.
    The others look alike but are ordinary: long compound or hyphenated words
    with a number, part numbers, dates, scores and measurements.
    """
    rng = np.random.default_rng(seed)
    filler = "the order was sent with a note and then we saw that it had come from another place in time".split()
    cues = {"secret": ["token = \"", "api_key: ", "password=", "secret '", "Bearer "], "account": ["IBAN ", "account: "],
            "identity": ["SSN ", "passport id: ", "tax id "], "contact": ["phone: ", "call me at ", "write to ", "tel. "]}

    def some(alphabet: str, size: int) -> str:
        return "".join(rng.choice(list(alphabet), size))

    def digits(pattern: str) -> str:
        return "".join(some("0123456789", 1) if c == "9" else c for c in pattern)

    def account() -> str:
        country, rest = some("ABCDEFGH", 2), some("0123456789", 18)
        check = 98 - int("".join(str(int(c, 36)) for c in rest + country) + "00") % 97
        return f"{country}{check:02}{rest}"

    def private(kind: str) -> str:
        return {"secret": lambda: some(rng.choice(["0123456789abcdef", "ABCDEFGHJKLMNPQabcdefghjkmnpqrstuvw0123456789"]),
                                       int(rng.integers(20, 65))),
                "account": account, "identity": lambda: digits("999-99-9999"),
                "contact": lambda: rng.choice([digits("(999) 999-9999"), digits("999-999-9999"),
                                               f"{some('abcdefg', 6)} [at] {some('hijklm', 5)} [dot] com"])}[kind]()

    def ordinary(kind: str) -> str:
        return {"secret": lambda: rng.choice(["-".join(rng.choice(filler, 5)) + digits("-99"), some("0123456789", 18),
                                              "".join(rng.choice(filler, 6)) + digits("9"), "=" * 20 + "1"]),
                "account": lambda: some("ABCDEFGH", 2) + digits("99 9999 9999 9999"),
                "identity": lambda: digits("999 99 9999"),
                "contact": lambda: digits("999 999 9999")}[kind]()

    examples, answers = [], []
    while len(examples) < n:
        kind, yes = str(rng.choice(list(PROPOSED_KINDS))), bool(rng.random() < 0.5)
        lead = " ".join(rng.choice(filler, 8)) + " "
        if rng.random() < (0.85 if yes else 0.03):
            lead += str(rng.choice(cues[kind]))
        text = lead + (private if yes else ordinary)(kind) + " " + " ".join(rng.choice(filler, 4))
        for span in proposals(text):
            if span[0] == kind:
                examples.append((text, span))
                answers.append(yes)
    return examples, np.array(answers, float)


@dataclass
class Judge:
    """Boosted trees with the least score that counts, for each proposed kind."""

    trees: BoostedTrees
    least: dict[str, float]

    @classmethod
    def fit(cls, examples: int = EXAMPLES, seed: int = 7) -> Judge:
        """Fit to made-up examples; set thresholds by precision on as many others."""
        texts, yes = made_up_examples(examples, seed)
        trees = BoostedTrees.fit(np.array([features(*e) for e in texts], float), yes)
        texts, yes = made_up_examples(examples, seed + 1)
        scores = trees.score(np.array([features(*e) for e in texts], float))
        least = {}
        for kind in PROPOSED_KINDS:
            own = np.array([span[0] == kind for _, span in texts])
            order = np.argsort(-scores[own])
            precision = np.cumsum(yes[own][order]) / np.arange(1, len(order) + 1)
            good = np.flatnonzero(precision >= LEAST_PRECISION)
            least[kind] = max(0.0, float(scores[own][order][good[-1]])) if len(good) else np.inf
        return cls(trees, least)

    def accepted(self, text: str, taken: list[Span]) -> list[Span]:
        """Proposed spans that score high enough, the best first where they overlap each other or `taken`."""
        spans = proposals(text)
        if not spans:
            return []
        scores = self.trees.score(np.array([features(text, s) for s in spans], float))
        kept, covered = [], bytearray(len(text))
        for _, start, end in taken:
            covered[start:end] = b"\1" * (end - start)
        for k in np.argsort(-scores, kind="stable"):
            kind, start, end = spans[k]
            if scores[k] >= self.least[kind] and covered.find(1, start, end) < 0:
                kept.append(spans[k])
                covered[start:end] = b"\1" * (end - start)
        return sorted(kept, key=lambda s: (list(PROPOSED_KINDS).index(s[0]), s[1]))


SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_private(text: Column, judge: Judge | None = None) -> Column:
    """Column of private spans in a text: kind, start and end in code points, end exclusive.

    Fixed kinds come first, in the order of FIXED_KINDS, then the proposed
    ones; within a kind, spans are in order and do not overlap. Null and empty
    texts have none. Texts are searched whole, in time that grows with their
    length, however long their words and numbers are.
    """
    model = judge or Judge.fit()
    trees, least = model.trees, model.least

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        own = Judge(trees, least)
        for batch in batches:
            found = []
            for value in batch:
                text = value.as_py() or ""
                fixed = fixed_spans(text)
                found.append([{"kind": k, "start": a, "end": b} for k, a, b in fixed + own.accepted(text, fixed)])
            yield pa.array(found, kind)

    return spans(text)


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first by start."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        return F.when(s["start"] < done["at"], done).otherwise(F.struct(
            F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                     F.lit("["), s["kind"], F.lit("]")).alias("out"), s["end"].alias("at")))

    return F.aggregate(ordered, begin, step, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))
