"""License detection with ordered signature rules.

Every rule is a pattern over a text's words, keywords of which one must occur
before the pattern is tried, and a priority. Detections are taken by priority, then by
length; one that lies within a detection already taken is suppressed, so that
"GNU Lesser General Public License" is no finding of the plain GPL.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from .texts import map_texts

# Letters of words: digits, a-z after lower-casing A-Z, and all bytes of other characters.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Phrases that count wherever their words stand consecutively, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Names of licence families as they are written in words, their label, keywords and numbered versions.
FAMILIES = [
    ("gnu affero general public license|affero gpl|agpl", "agpl", "affero|agpl", "1 3"),
    ("gnu (?:lesser|library) general public license|lesser gpl|lgpl", "lgpl", "lesser|library|lgpl", "2 2.1 3"),
    ("gnu free documentation license|gfdl", "gfdl", "documentation|gfdl", "1.1 1.2 1.3"),
    ("gnu general public license|gnu gpl|gpl", "gpl", "general|gpl", "1 2 3"),
    ("apache (?:software )?license|asl", "apache", "apache|asl", "1.0 1.1 2"),
    ("mozilla public license|mpl", "mpl", "mozilla|mpl", "1.0 1.1 2.0"),
    ("eclipse public license|epl", "epl", "eclipse|epl", "1.0 2.0"),
    ("european union public licen[cs]e|eupl", "eupl", "european|eupl", "1.1 1.2"),
    ("common development and distribution license|cddl", "cddl", "distribution|cddl", "1.0 1.1"),
    ("open software license|osl", "osl", "software|osl", "1.0 2.0 2.1 3.0"),
    ("academic free license|afl", "afl", "academic|afl", "1.1 1.2 2.0 2.1 3.0"),
    ("artistic license", "artistic", "artistic", "1.0 2.0"),
    ("boost software license|bsl", "bsl", "boost|bsl", "1.0"),
    ("open font license|ofl", "ofl", "font|ofl", "1.0 1.1"),
    ("open data commons open database license|open database license|odbl", "odbl", "database|odbl", "1.0"),
    ("mit license|expat license", "mit", "license", ""),
    ("isc license", "isc", "isc", ""),
    ("zlib license", "zlib", "zlib", ""),
    ("postgresql license", "postgresql", "postgresql", ""),
    ("python software foundation license|psf license", "psf", "license", "2"),
    ("php license", "php", "php", "3.0 3.01"),
    ("do what the fuck you want to public license|wtfpl", "wtfpl", "wtfpl|fuck", "2"),
] + [(f"(?:bsd {n} clause|{n} clause bsd|{word} clause bsd)(?: license)?", f"bsd-{n}-clause", "bsd", "") for n, word in ((2, "two"), (3, "three"), (4, "four"))]
FAMILIES.append(("bsd license", "bsd", "bsd", ""))
# Names too common to count by themselves: they name a licence only where a text says that it is licensed.
BARE = {"mit": "mit|expat", "apache": "apache", "bsd": "bsd", "isc": "isc", "zlib": "zlib", "postgresql": "postgresql", "artistic": "artistic", "php": "php"}
# Creative Commons: every permitted set of conditions, in words and in short.
_TERMS = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative|atives|s)", "sa": "share ?alike"}
for _terms in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"):
    _long = " ".join(_TERMS[t] for t in _terms.split())
    FAMILIES.append((f"cc {_terms}|creative commons {_long}", f"cc-{_terms.replace(' ', '-')}", "cc|creative", "1.0 2.0 2.5 3.0 4.0"))

# Ways to state a licence; the earlier, the surer. {n} is its name, {v} its version. The first two also take bare names.
STATEMENTS = [
    ("spdx license identifier {n}(?: license)?(?: version)?{v}", 1.0),
    ("(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?(?:{n})(?: license)?(?: version)?{v}", 0.95),
    ("under (?:the terms of )?(?:the |an? )?(?:{n})(?: license)?(?: version)?{v}", 0.85),
    ("(?:{n})(?: license)?(?: version)?{v}", 0.7),
]
OTHERS = [
    ("all rights reserved", "all-rights-reserved", "reserved", 0.8),
    ("(?:released|dedicated|placed) (?:in|in ?to|to) the public domain", "public-domain", "public domain", 0.8),
    ("cc0(?: 1 0)?|creative commons zero", "cc0", "cc0|zero", 0.8),
    ("this is free and unencumbered software", "unlicense", "unencumbered", 0.9),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", "hereby granted", 0.9),
    ("permission to use copy modify and or distribute this software for any purpose", "isc", "permission to use", 0.9),
    ("redistribution and use in source and binary forms", "bsd", "redistribution", 0.8),
    ("licensed under the [^ ]+ license", "other", "licensed", 0.4),
]


@dataclass(frozen=True)
class Rule:
    pattern: re.Pattern
    label: str
    keywords: tuple[bytes, ...]
    confidence: float


def build_rules() -> list[Rule]:
    """All rules, surest first; those with a version before those without."""
    rules = []
    for place, (way, confidence) in enumerate(STATEMENTS):
        for versioned in (True, False):
            for name, label, keyword, versions in FAMILIES:
                if place < 2 and label in BARE:
                    name, keyword = f"{name}|{BARE[label]}", f"{keyword}|{BARE[label]}"
                for v in versions.split() if versioned else [""]:
                    # "2" also reads 2.0; versions are separate words here: "2 0".
                    number = re.sub(r"\.", " ", v) + ("(?: 0)?" if v and "." not in v else "")
                    text = way.replace("{n}", f"(?:{name})").replace("{v}", f"(?: ?v ?| ){number}" if v else "")
                    tag = label if not v or label.startswith("cc-") else f"{label}-{v.removesuffix('.0')}"
                    rules.append(Rule(re.compile(f" {text}(?= )".encode()), tag, tuple(keyword.encode().split(b"|")), confidence - 0.05 * (not versioned)))
    rules += [Rule(re.compile(f" (?:{t})(?= )".encode()), label, tuple(k.encode().split(b"|")), c) for t, label, k, c in OTHERS]
    return sorted(rules, key=lambda r: -r.confidence)


# A text without any of these words states no licence that a rule knows.
_GATE = re.compile(rb" (?:licen[cs]\w*|spdx|reserved|public domain|cc0?|unencumbered|hereby|permission|redistribution|(?:[al]?gpl|gfdl|mpl|e?u?pl|cddl|osl|afl|asl|bsl|ofl|odbl|wtfpl)(?:v\d+)?|bsd|creative commons)(?= )")


# More bytes than any rule's match is long.
_REACH = 200


def _passages(words: bytes) -> list[tuple[int, int]]:
    """Where a rule can match: around the gate's words, cut between words, overlaps joined."""
    spans: list[tuple[int, int]] = []
    for m in _GATE.finditer(words):
        start = words.rfind(b" ", 0, max(1, m.start() - _REACH))
        stop = words.find(b" ", m.end() + _REACH)
        start, stop = max(start, 0), len(words) if stop < 0 else stop + 1
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, stop))
    return spans


def detect(words: bytes, rules: list[Rule]) -> list[tuple[int, int, str, float]]:
    """Detections (start, end, label, confidence) in words joined by single spaces, with a space at either end."""
    out = []
    for start, stop in _passages(words):
        passage, found = words[start:stop], []
        for order, rule in enumerate(rules):
            if any(k in passage for k in rule.keywords):
                found += [(order, m.start() + 1, m.end(), rule) for m in rule.pattern.finditer(passage)]
        kept: list[tuple[int, int, str, float]] = []
        # Detections already taken, by stretch of text: none that holds another starts over a stretch before it.
        taken: dict[int, list[tuple[int, int]]] = {}
        for _, a, b, rule in sorted(found, key=lambda f: (-f[3].confidence, f[1] - f[2], f[0])):
            stretch = a // _REACH
            if not any(x <= a and b <= y for s in (stretch - 1, stretch) for x, y in taken.get(s, ())):
                kept.append((a, b, rule.label, rule.confidence))
                taken.setdefault(stretch, []).append((a, b))
        out += [(a + start, b + start, label, c) for a, b, label, c in sorted(kept)]
    return out


def _phrase_places(words: bytes) -> list[tuple[int, str]]:
    places = []
    for phrase, label in PHRASES.items():
        at, counted, before = words.find(f" {phrase} ".encode()), 0, 0
        while at >= 0:
            before += words.count(b" ", counted, at)
            counted = at
            places.append((before, label))
            at = words.find(f" {phrase} ".encode(), at + 1)
    return places


def scan_licenses(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and what each whole text says about its licence.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for
    the fixed phrases; ``labels`` of phrases and rules together; ``score``, the
    confidence of the surest detection. Labels are distinct, sorted and joined by
    commas. A null text counts as empty: no words, no labels, score 0.
    """

    def make():
        rules = build_rules()

        def scan(text):
            split = (text or "").encode().translate(_TO_WORDS).split()
            words = b" " + b" ".join(split) + b" "
            if not _GATE.search(words):
                return len(split), 0, None, None, "", "", 0.0
            base = _phrase_places(words)
            found = detect(words, rules)
            starts = [at for at, _ in base]
            labels = {label for _, label in base}
            score = max([1.0 if base else 0.0, *(c for _, _, _, c in found)])
            first, last = min(starts, default=None), max(starts, default=None)
            both = labels | {label for _, _, label, _ in found}
            return len(split), len(base), first, last, ",".join(sorted(labels)), ",".join(sorted(both)), score

        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        return lambda texts: dict(zip(names, zip(*map(scan, texts)))) if texts else {n: [] for n in names}

    return map_texts(docs, make, "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double", keep)
