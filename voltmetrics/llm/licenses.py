"""Find licence texts in documents.

Templates are short notices and whole licence texts.  An inverted index holds
their winnowed fingerprints: the rarest shingle of words in every window.  A
document that has enough of a template's fingerprints in about their places is
aligned with it word by word, within a band, from one of them in both
directions, so that changed, missing and added words are tolerated and the
covered share and the span are known.

Shingle and window follow from the length of the template.  If a match lacks
or changes no more words than ``MIN_COVERAGE`` allows, its unbroken runs of
words hold a number of fingerprints that can be told beforehand.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmetrics.llm.license_wordings import wordings

# How many words the alignment may skip at one place, and the least share of a template to report.
BAND = 8
MIN_COVERAGE = 0.8
# Templates from this length on differ from each other in many words, shorter ones perhaps only in a name or number.
WHOLE_WORDS = 100

# The most usual notices: identifier and wording.  ``license_wordings`` has the others.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                      "and associated documentation files, to deal in the Software without restriction",
    "BSD-redistribution": "Redistribution and use in source and binary forms, with or without modification, are "
                          "permitted provided that the following conditions are met",
}

# Words that tell licences apart, as numbers do: a match has all those of its template and no others.
NAMING = frozenset("""
    apache mit isc zlib boost bsd freebsd gnu gpl lgpl agpl gfdl affero lesser mozilla mpl eclipse epl artistic unlicense
    creative cc cc0 nc sa nd noncommercial sharealike noderivatives noderivs
""".split())

_WORD = re.compile("[A-Za-z0-9]+")


def _is_number(word: str) -> bool:
    return any(map(str.isdigit, word))


class Template:
    """The words of one wording, and what a match of it needs."""

    def __init__(self, name: str, text: str):
        self.name, self.words = name, _WORD.findall(text.lower())
        size, self.distinct = len(self.words), frozenset(self.words)
        self.whole = size >= WHOLE_WORDS
        self.count = 0  # of fingerprints in the index
        self.naming = frozenset() if self.whole else self.distinct & NAMING
        self.numbers = Counter() if self.whole else Counter(filter(_is_number, self.words))
        self.needed = self.naming | self.numbers.keys()
        self.may_miss = size - math.ceil(MIN_COVERAGE * size)
        self.slack = BAND + self.may_miss
        # The missing words leave at most so many runs, of which one is at least this long.
        runs = self.may_miss + 1
        run = math.ceil((size - self.may_miss) / runs)
        self.shingle = max(min(run, 2), run - 1)
        self.window = run - self.shingle + 1
        # A run holds a fingerprint for each full window of shingles in it.
        self.least = max(1, math.ceil((size - self.may_miss - (run - 1) * runs) / self.window))

    def fingerprints(self, shared: Counter[tuple[str, ...]]) -> set[int]:
        """Positions of the winnowed shingles; of each window, the one that fewest templates share."""
        rank = [(shared[shingle], shingle) for shingle in _shingles(self.words, self.shingle)]
        return {min(range(at, at + self.window), key=rank.__getitem__) for at in range(len(rank) - self.window + 1)}

    def align(self, words: list[str], at: int, own: int) -> tuple[int, int, int]:
        """``(matched, first, last)`` of the alignment in which word ``at`` is the template's word ``own``."""
        size, start = len(self.words), at - own
        if start >= 0 and words[start:start + size] == self.words:
            return size, start, start + size - 1
        near = self.distinct.intersection(words[max(0, start - self.slack):start + size + self.slack])
        if len(near) < len(self.distinct) - self.may_miss or not self.needed <= near:
            return 0, at, at
        before, back = _extend(self.words[:own][::-1], words[max(0, start - self.slack):at][::-1], self.may_miss)
        after, ahead = _extend(self.words[own + 1:], words[at + 1:start + size + self.slack], self.may_miss)
        return before + 1 + after, at - back, at + ahead

    def matches(self, words: list[str], hits: list[tuple[int, int]]) -> Iterator[tuple[int, float, int, int]]:
        """``(rank, coverage, first, last)`` of each match, given where in both the fingerprints are.

        The rank is the number of matched words less those missing and added.
        """
        starts = sorted(at - own for at, own in hits)
        support, tried, ranges = Counter(starts), set(), []
        # The start that most fingerprints agree on comes first.
        for at, own in sorted(hits, key=lambda hit: (-support[hit[0] - hit[1]], hit)):
            start = at - own
            close = bisect_right(starts, start + self.slack) - bisect_left(starts, start - self.slack)
            if close < self.least or start in tried or any(first <= at <= last for first, last in ranges):
                continue
            matched, first, last = self.align(words, at, own)
            if self.whole:
                ranges.append((first, last))
            else:
                tried.add(start)
            if matched < len(self.words) - self.may_miss:
                continue
            span = words[first:last + 1]
            if self.whole or NAMING.intersection(span) == self.naming \
                    and not self.numbers - Counter(filter(_is_number, span)):
                yield 3 * matched - len(span) - len(self.words), matched / len(self.words), first, last


def _shingles(words: list[str], size: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[at:] for at in range(size)))


def _extend(template: list[str], words: list[str], may_miss: int) -> tuple[int, int]:
    """How many words match in the best alignment from the start of both, and how many words it reaches over.

    Cells hold ``(twice the matches - skipped words, matches, -reach)``.  The band follows
    the best alignment so far, and ends where more than ``may_miss`` words are missing.
    """
    none = (-len(template) - len(words) - BAND, 0, 0)
    above = {j: (-j, 0, 0) for j in range(min(len(words), BAND) + 1)}
    best, drift = (0, 0, 0), 0
    for i, wanted in enumerate(template, 1):
        row: dict[int, tuple[int, int, int]] = {}
        most = 0
        for j in range(max(0, i + drift - BAND), min(len(words), i + drift + BAND) + 1):
            skipped = max(above.get(j, none), row.get(j - 1, none))
            cell = (skipped[0] - 1, *skipped[1:])
            if j and words[j - 1] == wanted:
                before = above.get(j - 1, none)
                cell = max(cell, (before[0] + 2, before[1] + 1, -j))
            row[j] = cell
            most = max(most, cell[1])
        if not row or i - most > may_miss:
            break
        top = max(row, key=row.__getitem__)
        if row[top] > best:
            best, drift = row[top], top - i
        above = row
    return best[1], -best[2]


def _is_free(kept: list[tuple[int, int, str, float]], first: int, last: int) -> bool:
    """Whether no match in the sorted list ``kept`` has one of the words from ``first`` to ``last``."""
    at = bisect_right(kept, (last + 1,))
    return at == 0 or kept[at - 1][1] < first


class Scanner:
    """The inverted index of a set of templates, given as ``(name, wording)``."""

    def __init__(self, templates: Iterable[tuple[str, str]]):
        known = [template for template in (Template(*t) for t in templates) if template.words]
        shared = Counter(shingle for t in known for shingle in set(_shingles(t.words, t.shingle)))
        # By shingle length, then by shingle.
        self.index: dict[int, dict[tuple[str, ...], list[tuple[Template, int]]]] = {}
        for template in known:
            index, places = self.index.setdefault(template.shingle, {}), sorted(template.fingerprints(shared))
            template.count = len(places)
            for own in places:
                index.setdefault(tuple(template.words[own:own + template.shingle]), []).append((template, own))

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """``(template, coverage, start, end)`` of each match, in code points with the end exclusive.

        Where matches overlap, only the best one counts.
        """
        # Lower case only now, since some other letters become ASCII ones with it.
        words = " ".join(_WORD.findall(text or "")).lower().split()
        hits: dict[Template, list[tuple[int, int]]] = {}
        for size, index in self.index.items():
            for at, shingle in enumerate(_shingles(words, size)):
                if shingle in index:
                    for template, own in index[shingle]:
                        hits.setdefault(template, []).append((at, own))
        if not hits:
            return []
        present = frozenset(words)
        able = [t for t, places in hits.items() if len(places) >= t.least and t.needed <= present]
        kept: list[tuple[int, int, str, float]] = []

        def keep(templates: list[Template]) -> None:
            found = {(match, template.name) for template in templates
                     for match in template.matches(words, [hit for hit in hits[template] if _is_free(kept, hit[0], hit[0])])}
            for (_, coverage, first, last), name in sorted(found, key=lambda f: (-f[0][0], -f[0][1], f[0][2], f[1])):
                if _is_free(kept, first, last):
                    insort(kept, (first, last, name, coverage))

        # Whole texts outrank the short wordings in them.  Related ones share much, so the one with the largest share of
        # its fingerprints goes first and leaves the others only what it does not cover.
        for template in sorted((t for t in able if t.whole),
                               key=lambda t: (-len({own for _, own in hits[t]}) / t.count, t.name)):
            keep([template])
        keep([template for template in able if not template.whole])
        spans = [m.span() for m in _WORD.finditer(text)]
        return [(name, coverage, spans[first][0], spans[last][1]) for first, last, name, coverage in kept]


def default_templates() -> list[tuple[str, str]]:
    """``(identifier, wording)`` of all notices, titles and permissions known here, each wording once."""
    known = {" ".join(_WORD.findall(text.lower())): name for name, text in [*wordings(), *NOTICES.items()]}
    return [(name, text) for text, name in known.items()]


def license_texts(folder: str) -> list[tuple[str, str]]:
    """``(identifier, text)`` of each whole licence text in a folder with one file per licence, named after it.

    Of equal texts the longest name counts; a version such as ``-3`` becomes
    ``-3.0``.  A folder that does not exist holds none.
    """
    files = sorted((file for file in Path(folder).glob("*") if file.is_file()), key=lambda file: (len(file.name), file))
    texts = {file.read_text("utf-8", "replace"): file.name for file in files}
    return [(re.sub(r"-(\d+)$", r"-\1.0", name), text) for text, name in texts.items()]


def find_licenses(docs: DataFrame, templates: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """``(doc_id, license, coverage, start, end)`` for each licence text in the whole texts of ``docs``.

    ``templates`` are pairs of name and wording (default: ``default_templates()``),
    to which ``license_texts`` adds whole texts.  Letters count in any case and
    punctuation not at all.  Texts that are null or hold no licence give no row,
    nor does an empty table; very long texts are searched whole; repeated rows
    give repeated rows; columns besides ``doc_id`` and ``text`` are ignored.
    """
    scanner = Scanner(default_templates() if templates is None else templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc.as_py(), *match) for doc, text in zip(*batch.columns) for match in scanner.scan(text.as_py())]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "license", "coverage", "start", "end"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, license string, coverage double, start long, end long")
