"""Near words and forms against all edits of every word."""

from __future__ import annotations

import random
import re
from collections import Counter

from starlayer.llm.spelling_variants import one_edit, spelling_variants


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    gone = {a + b[1:] for a, b in cuts if b}
    changed = {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (gone | changed | {a + c + b for a, b in cuts for c in letters}) - {word}


def plain(texts, min_chars=5, min_count=3):
    seen = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    n = {w: k for w, k in seen.items() if len(w) >= min_chars and k >= min_count}
    letters = "".join(sorted(set("".join(n))))
    near = {w: sorted((x for x in edits(w, letters) if x in n), key=lambda x: (-n[x], x)) for w in n}
    form = {w: x[0] if x and n[x[0]] >= 2 * n[w] else None for w, x in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_variants_equal_all_edits(make_docs, odd_texts):
    rng = random.Random(3)
    long = "z" * 40
    texts = odd_texts + [
        *(" ".join("".join(rng.choices("abcé", k=rng.randint(4, 7))) for _ in range(1_500)) for _ in range(4)),
        f"ÀBCDE àbcde Àbcde ÀbcdÉ {long} {long}z {long[1:]}y WORDS words, word's ×÷×÷× " * 3,
        "chain " * 40 + "chaim " * 20 + "chaimm " * 10 + "chammm " * 5,
    ]
    wanted = plain(texts)
    assert sum(w[1] is not None and w[1] != w[2] for w in wanted)  # some forms have forms of their own
    rows = [tuple(r) for r in spelling_variants(make_docs(texts)).collect()]
    assert len(rows) == len(wanted) and set(rows) == wanted


def test_shorter_words_and_single_ones_on_request(make_docs):
    texts = ["a b ab abc ab a", "a" * 3, None]
    assert {tuple(r) for r in spelling_variants(make_docs(texts), min_chars=1, min_count=1).collect()} == plain(texts, 1, 1)


def test_no_words(make_docs):
    assert spelling_variants(make_docs([None, "", "few words"])).collect() == []
    assert spelling_variants(make_docs(["a"]).filter("false")).collect() == []


def test_one_edit():
    assert [one_edit(b"abcd", w) for w in (b"abcd", b"abd", b"abcde", b"xabcd", b"abxd", b"bacd", b"ab", b"abdx")] == [
        False, True, True, True, True, False, False, False,
    ]
