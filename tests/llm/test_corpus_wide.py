"""Repeated passages, ranked search and the filter audit against brute-force answers on small made-up rows."""

import math
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import ranked_search, substring_dedup
from ledgerlake.llm.filter_audit import FILTERS, audit_filters
from ledgerlake.llm.fm_index import PhraseIndex
from ledgerlake.llm.ranked_search import rank_documents, shared_sums
from ledgerlake.llm.substring_dedup import drop_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# Made-up texts: null, empty, white space only, repeated words, control characters and one very long word.
ODD_TEXTS = [None, "", " \t\n ", "word", "word", "a b c " * 400, "Ünïcode — OK\x0b\x0cend\x85more", "x" * 70_000]
COLUMNS = "doc_id long, text string, source string, id string, part string, row string, mask string"


def documents(spark, rows):
    """``rows`` of id and text, with a source and columns named like ones that operators add."""
    return spark.createDataFrame([(k, t, f"s{n % 2}" if n % 5 else None, "i", "p", "r", "m") for n, (k, t) in enumerate(rows)], COLUMNS)


# Repeated passages

@given(st.lists(st.integers(1, 3), min_size=1, max_size=60), st.integers(2, 6))
@settings(max_examples=200, deadline=None)
def test_matching_statistics_equal_a_plain_search(symbols, depth):
    text = np.array([*symbols, 0])
    length, low, high = (x.tolist() for x in PhraseIndex(text, 4, depth).matching_statistics(np.arange(len(symbols))))
    for end in range(len(symbols)):
        longest = max((n for n in range(1, min(depth, end + 1) + 1) if sum(
            symbols[k:k + n] == symbols[end - n + 1:end + 1] for k in range(len(symbols) - n + 1)) > 1), default=0)
        assert min(length[end], end + 1) == longest


def without_repeats(rows, width):
    first = {}
    split = [(-1 if k is None else k, WORD.findall(t or "")) for k, t in rows]
    windows = [[tuple(words[at:at + width]) for at in range(len(words) - width + 1)] for _, words in split]
    for (k, _), held in zip(split, windows):
        for at, window in enumerate(held):
            first[window] = min(first.get(window, (k, at)), (k, at))
    kept = []
    for (k, words), held in zip(split, windows):
        gone = {at + j for at, window in enumerate(held) if first[window] < (k, at) for j in range(width)}
        kept.append((k, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)))
    return sorted(kept)


@pytest.mark.parametrize("hot,size", [(5000, 8_000_000), (3, 200)])
def test_repeated_passages_are_cut(spark, monkeypatch, hot, size):
    monkeypatch.setattr(substring_dedup, "HOT_ANCHOR", hot)
    monkeypatch.setattr(substring_dedup, "INDEX_BYTES", size)
    monkeypatch.setattr(substring_dedup, "MERGED_PASSAGES", 50)
    rng = np.random.default_rng(7)
    words = [f"w{k}" for k in range(300)]
    passage = " ".join(rng.choice(words, 15))
    rows = [(k, t) for k, t in enumerate(ODD_TEXTS, 100)]
    for k in range(40):
        own = list(rng.choice(words, 30))
        at = int(rng.integers(0, 30))
        rows.append((k, " ".join(own[:at] + ([passage] if k % 3 else []) + own[at:])))
    rows += [(50, rows[20][1]), (51, rows[20][1].replace(" ", "\n")), (52, rows[21][1]), (52, rows[21][1] + " more"), (None, rows[22][1])]
    got = drop_repeated_passages(documents(spark, rows), width=8).collect()
    assert sorted((-1 if r.doc.doc_id is None else r.doc.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == without_repeats(rows, 8)


def test_repeated_rows_are_no_repeats_of_each_other(spark):
    text = " ".join(f"w{k}" for k in range(30))
    got = drop_repeated_passages(documents(spark, [(1, text), (1, text), (2, text)]), width=10).collect()
    assert sorted((r.doc.doc_id, r.n_removed) for r in got) == [(1, 0), (1, 0), (2, 30)]
    assert drop_repeated_passages(documents(spark, [(1, text)]).limit(0)).count() == 0


# Ranked search

@given(st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=8))
@settings(max_examples=200, deadline=None)
def test_shared_sums_add_up_to_the_queries(queries):
    sums, rest = shared_sums([sorted(q) for q in queries], 10)
    held = [{t} for t in range(10)]
    for a, b in sums:
        assert not held[a] & held[b]
        held.append(held[a] | held[b])
    for query, parts in zip(queries, rest):
        assert sorted(t for p in parts for t in held[p]) == sorted(query)
    assert len(set(sums)) == len(sums)


def ranked(docs, items, k):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counted = [(d, Counter(TERM.findall((t or "").translate(lower)))) for d, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    terms = {}
    for item, text in items:
        terms.setdefault(item, set()).update(TERM.findall((text or "").translate(lower)))
    found = []
    for item, held in terms.items():
        scores = []
        for d, c in counted:
            damped = 10 + 90 * sum(c.values()) * n_docs // n_terms if c else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (
                10 ** 9 * c[t] // (1000 * c[t] + 8 * damped)) for t in held if c[t])
            scores += [(-score, d)] if score else []
        found += [(item, n, d, -s) for n, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("at_once,cells", [(2000, 4_000_000), (2, 50)])
def test_ranks_equal_a_plain_search(spark, monkeypatch, at_once, cells):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    rng = np.random.default_rng(8)
    words = ["the", "The", "of", "Über", "naïve-x", "a1", *(f"t{k}" for k in range(30))]
    docs = list(enumerate(ODD_TEXTS + [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(80)] + ["t1 t2"] * 15))
    items = [(k, " ".join(rng.choice(words, 6))) for k in range(7)] + [(7, None), (8, "?!"), (9, "unheard"), (3, "t5 t6")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = rank_documents(documents(spark, docs), asked, k=10)
    assert sorted(tuple(r) for r in got.collect()) == ranked(docs, items, 10)
    assert rank_documents(documents(spark, docs).limit(0), asked).count() == 0
    assert rank_documents(documents(spark, docs), asked.limit(0)).count() == 0


# Filter audit

def test_filter_audit_equals_plain_counts(spark):
    rng = np.random.default_rng(9)
    texts = [t for t in ODD_TEXTS]
    for k in range(60):
        words = [f"w{x}" for x in rng.integers(0, 40 if k % 3 else 900, 150 + 10 * (k % 12))]
        texts.append(" ".join(words) + (" #1" if k % 4 == 0 else "") + (" LOUD" * 30 if k % 5 == 0 else ""))
    texts += texts[10:30] + ["twice"] * 30
    rows = list(enumerate(texts)) + [(5, texts[5]), (None, "twice")]
    docs = documents(spark, rows)
    labels = [(k, k % 2, k % 7 == 0) for k in range(0, len(texts), 2)] + [(4, 1, None), (None, 1, 1)]
    asked = spark.createDataFrame([(k, q, None if t is None else int(t)) for k, q, t in labels], "doc_id long, quality int, toxic int")

    earliest = {}
    for k, t in rows:
        if k is not None:
            earliest[t or ""] = min(earliest.get(t or "", k), k)
    known = []
    for k, t, part in ((r.doc_id, r.text or "", r.source or "") for r in docs.collect()):
        words = WORD.findall(t)
        failed = {f for f, bad in zip(FILTERS, (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
            re.search(r"[#$%&*|]", t), k is not None and earliest[t] < k)) if bad}
        known.append((part, failed, any(k == x and q == 1 for x, q, _ in labels if x is not None),
                      any(k == x and bad == 1 for x, _, bad in labels if x is not None)))
    expected = set()
    for part in {x[0] for x in known}:
        own = [x[1:] for x in known if x[0] == part]
        removed = Counter()
        for order in permutations(FILTERS):
            removed.update(next(f for f in order if f in failed) for failed, _, _ in own if failed)
        for order in permutations(FILTERS):
            for step, f in enumerate(order, 1):
                before = set(order[:step - 1])
                here = [x for x in own if f in x[0] and not x[0] & before]
                expected.add((part, "".join(order), step, sum(not x[0] & {f, *before} for x in own), len(here),
                              sum(f in x[0] and bool(x[0] & before) for x in own), sum(x[0] == {f} for x in own),
                              sum(x[1] for x in here), sum(x[2] for x in here), removed[f]))
    got = [tuple(r) for r in audit_filters(docs, asked).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert audit_filters(docs.limit(0), asked).count() == 0
