"""Find licence wording in texts with token automata compiled from templates.

A template is the licence's wording with markup for what may vary::

    licensed under the <<beginOptional>>terms of the<<endOptional>> MIT license
    copyright <<var;words=1-8>> all rights reserved

All words outside the markup must stand in the text exactly, in order and
without gaps; optional regions may be absent and a ``var`` region takes any
words in the given number. Typographic quotes and dashes part words as their
plain forms do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that stand for a licence wherever they occur, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wording of common licence notices, by label.
NOTICES = {
    "apache-2.0": "licensed under the <<beginOptional>>terms of the<<endOptional>> apache license <<beginOptional>>version<<endOptional>> 2 0",
    "cc-by-nc": "licensed under <<beginOptional>>a creative commons<<endOptional>> cc by nc <<beginOptional>><<var;words=1-2>><<endOptional>>",
    "copyright-notice": "copyright <<var;words=1-8>> all rights reserved",
    "gpl-notice": "licensed under the <<beginOptional>>terms of the<<endOptional>> <<beginOptional>>gnu<<endOptional>> general public license"
    " <<beginOptional>>version <<var;words=1-1>><<endOptional>>",
    "mit": "<<beginOptional>>licensed<<endOptional>> <<beginOptional>>released<<endOptional>> under the <<beginOptional>>terms of the<<endOptional>>"
    " mit license",
    "gpl-header": "you can redistribute it and or modify it under the terms of the gnu <<beginOptional>>lesser<<endOptional>>"
    " <<beginOptional>>library<<endOptional>> <<beginOptional>>affero<<endOptional>> general public license as published by the free software"
    " foundation <<beginOptional>>either<<endOptional>> version <<var;words=1-2>> of the license"
    " <<beginOptional>>or at your option any later version<<endOptional>>",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0"
    " <<beginOptional>>if a copy of the mpl was not distributed with this file you can obtain one at <<var;words=1-1>> mozilla org mpl 2 0<<endOptional>>",
}


def _creative_commons() -> dict[str, tuple[str, ...]]:
    """Names of the Creative Commons licences in full, with or without a version."""
    ending = "<<beginOptional>>international<<endOptional>> <<beginOptional>>unported<<endOptional>> <<beginOptional>>public<<endOptional>>"
    versions = [f"{v} {ending} <<beginOptional>>license<<endOptional>>" for v in ("1 0", "2 0", "2 5", "3 0", "4 0")]
    names = {}
    for first, firsts in {"": [""], "-nc": ["noncommercial", "non commercial"]}.items():
        for last, lasts in {"": [""], "-sa": ["sharealike", "share alike"], "-nd": ["noderivatives", "no derivatives", "noderivs", "no derivs"]}.items():
            names[f"cc-by{first}{last}"] = tuple(
                f"creative commons attribution {a} {b} {v}" for a in firsts for b in lasts for v in (*versions, f"{ending} license")
            )
    return names


def _whole_texts() -> dict[str, str]:
    """The licences' whole texts, by the names of their files."""
    found = (files(__package__) / "licences").iterdir()
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in found if f.name.endswith(".txt")}


def _together(*groups: dict[str, str | tuple[str, ...]]) -> dict[str, tuple[str, ...]]:
    every: dict[str, tuple[str, ...]] = {}
    for label, wording in (item for group in groups for item in group.items()):
        every[label] = every.get(label, ()) + ((wording,) if isinstance(wording, str) else wording)
    return every


#: Notices, names and whole texts of common licences, by label.
TEMPLATES = _together(NOTICES, _creative_commons(), _whole_texts())

MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=(\d+)-(\d+))>>")
#: ASCII characters that aren't letters or digits part words; capital letters become small.
_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: UTF-8 of typographic dashes, quotes and ellipses, no-break spaces and angle quotes.
_TYPOGRAPHIC = re.compile(rb"(?:\xe2\x80[\x90-\x9f\xa6]|\xc2[\xa0\xab\xbb])+")

SCAN_SCHEMA = "doc_id long, n_words long, matches array<struct<label:string,phrase:boolean,start:long,words:long>>"


def words_of(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and any other characters beyond ASCII, in UTF-8 with small a-z."""
    return (text or "").encode().translate(_BYTES).split()


def _plain(words: list[bytes]) -> tuple[list[bytes], Sequence[int]]:
    """Words parted at typographic marks too, and for each the number of the word that it stands in."""
    joined = b" ".join(words)
    if b"\xe2\x80" not in joined and b"\xc2" not in joined:  # how the marks begin; far faster than the pattern
        return words, range(len(words))
    parts = [(part, at) for at, word in enumerate(words) for part in _TYPOGRAPHIC.split(word) if part]
    return [part for part, _ in parts], [at for _, at in parts]


class Automaton:
    """States that a run of words can reach in one template; None stands for any word."""

    def __init__(self, template: str):
        self.steps: list[dict[bytes | None, int]] = [{}]
        self.skips: list[set[int]] = [set()]
        opened: list[int] = []
        end = 0
        for text, markup in self._parts(template):
            for word in words_of(text):
                end = self._step(end, word)
            if markup is None:
                continue
            if markup[1] == "beginOptional":
                opened.append(end)
            elif markup[1] == "endOptional":
                self.skips[opened.pop()].add(end)
            else:
                least, most = int(markup[2]), int(markup[3])
                chain = [end]
                for _ in range(most):
                    end = self._step(end, None)
                    chain.append(end)
                for state in chain[least:-1]:
                    self.skips[state].add(end)
        self.end = end
        self.start = self._reach({0})
        self.first_words = {w for s in self.start for w in self.steps[s]}

    @staticmethod
    def _parts(template: str) -> Iterator[tuple[str, re.Match | None]]:
        at = 0
        for markup in MARKUP.finditer(template):
            yield template[at : markup.start()], markup
            at = markup.end()
        yield template[at:], None

    def _step(self, state: int, word: bytes | None) -> int:
        self.steps.append({})
        self.skips.append(set())
        self.steps[state][word] = len(self.steps) - 1
        return len(self.steps) - 1

    def _reach(self, states: set[int]) -> frozenset[int]:
        reached, new = set(states), list(states)
        while new:
            more = self.skips[new.pop()] - reached
            reached |= more
            new += more
        return frozenset(reached)

    def match(self, words: list[bytes], start: int) -> int:
        """How many words from ``start`` the template accepts, the most possible; 0 if none."""
        states, accepted = self.start, 0
        for at in range(start, len(words)):
            moves = {s[w] for s in map(self.steps.__getitem__, states) for w in (words[at], None) if w in s}
            if not moves:
                break
            states = self._reach(moves)
            if self.end in states:
                accepted = at + 1 - start
        return accepted


def _by_first_word(wordings: dict[str, tuple[str, ...]]) -> dict[bytes, list[tuple[str, Automaton]]]:
    starts: dict[bytes, list[tuple[str, Automaton]]] = {}
    for label, every in wordings.items():
        for automaton in map(Automaton, every):
            for word in automaton.first_words:
                starts.setdefault(word, []).append((label, automaton))
    return starts


def _places(words: list[bytes], starts: dict[bytes, list[tuple[str, Automaton]]]) -> Iterator[tuple[str, int, int]]:
    """Label, start and number of words of each match."""
    for at, word in enumerate(words):
        if word in starts:
            for label, automaton in starts[word]:
                if n := automaton.match(words, at):
                    yield label, at, n


def _scan(phrases: dict[str, str], templates: dict[str, str | tuple[str, ...]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    in_phrases = _by_first_word(_together(*({label: phrase} for phrase, label in phrases.items())))
    in_templates = _by_first_word(_together(templates))
    for batch in batches:
        counts, found = [], []
        for text in batch.column(1):
            words = words_of(text.as_py())
            counts.append(len(words))
            matches = [{"label": label, "phrase": True, "start": at, "words": n} for label, at, n in _places(words, in_phrases)]
            plain, place = _plain(words)
            for label, at, n in _places(plain, in_templates):
                start = place[at]
                matches.append({"label": label, "phrase": False, "start": start, "words": place[at + n - 1] - start + 1})
            found.append(matches)
        kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("words", pa.int64())]))
        yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(counts, pa.int64()), "matches": pa.array(found, kind)})


def license_matches(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str | tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """(doc_id, n_words, matches) per row of ``docs``: every place of the phrases and templates.

    ``phrases`` maps wording to a label, ``templates`` a label to one or
    several wordings with markup, which must begin with a word or an optional region. A null text
    counts as empty: no words, no matches. Rows that repeat a doc_id are scanned
    each for itself, a null doc_id is passed on. Other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_scan, phrases, templates), SCAN_SCHEMA)
