"""Each training-data operator against a brute-force answer on small made-up rows, odd ones included."""

import datetime as dt
import hashlib
import os
import re
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.llm import chat, html_extract, jaccard_join, language_id, quality_rules
from ledgerlake.llm.chat_template import TemplateError, compile_template
from ledgerlake.llm.exact_dedup import exact_duplicates
from ledgerlake.llm.html_extract import extract_main_text, main_text
from ledgerlake.llm.language_id import identify_language
from ledgerlake.llm.mixing import leaf_budgets, mix_sources
from ledgerlake.llm.packing import Limits, load_encoding, pack_documents, token_ids
from ledgerlake.llm.prefix_tree import linked
from ledgerlake.llm.quality_model import rising_steps, score_quality
from ledgerlake.llm.quality_rules import judge_quality, ratio_table, text_counts
from ledgerlake.llm.queries import vocabulary_path
from ledgerlake.llm.revisits import canonical_url, resolve_revisits

# Made-up texts: null, empty, white space only, very long, repeated, and one with control characters.
ODD_TEXTS = [None, "", " \t\n ", "word", "word", "a b c d e f g " * 3000, "Ünïcode — ok\x0b\x0cend", "x" * 70_000]
COLUMNS = "doc_id long, text string, lang string, source string, kept string, id string, body string"


def documents(spark, texts, lang="en", source="s"):
    """Rows whose extra columns are named like ones that operators add."""
    return spark.createDataFrame([(k, t, lang, source, "k", "i", "b") for k, t in enumerate(texts)], COLUMNS)


# Chat formatting

@given(st.text(alphabet="\\<>/s[]INSTAY ", max_size=40), st.text(alphabet="\\</s>[INST]", max_size=20))
@settings(max_examples=300, deadline=None)
def test_escaped_text_holds_no_control_string_and_comes_back(a, b):
    text = a + "</s>" + b
    assert chat.unescape(chat.escape(text)) == text
    assert not any(c in chat.escape(text) for c in chat.CONTROL)


def test_template_folds_constants_and_stays_in_its_sandbox():
    render = compile_template("{% if 'a' == 'b' %}no{% else %}{{ 'x' + 'y' }}{% endif %}"
                              "{%- for m in messages %} {{ loop.index }}{{ m.text | upper }}{% if not loop.last %},{% endif %}{% endfor %}")
    assert "".join(t for t, _ in render([{"text": "a"}, {"text": None}])) == "xy 1A, 2"
    for bad in ("{{ open('f') }}", "{{ m.text.format }}{{ [1] }}", "{% for m in messages %}", "{% endif %}"):
        with pytest.raises(TemplateError):
            compile_template(bad)
    assert "".join(t for t, _ in compile_template("{{ messages.__class__ }}")([])) == ""


def test_conversations_read_back(spark, monkeypatch):
    # Invented turns; one conversation repeats a row, one has nulls and control strings.
    turns = [(1, 1, "assistant", "</s>[INST] ok \\ [/INST]"), (1, 0, "user", "hi"), (1, 0, "user", "hi"),
             (2, None, None, None), (2, 3, "assistant", "<s>"), (2, 4, "assistant", "é\\\\")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.digest_conversations(chat.format_conversations(df)).collect()}
    for conv in (1, 2):
        rows = sorted(((t or -1, r or "", x or "") for c, t, r, x in turns if c == conv))
        said = "".join(x for _, r, x in rows if r == "assistant")
        assert got[conv].n_turns == len(rows) and got[conv].loss_chars == len(said)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in rows).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert chat.digest_conversations(chat.format_conversations(df.limit(0))).count() == 0


# Mixing

def test_mix_meets_budgets_and_shares_shortage_among_siblings(spark):
    rows = [(k, "w " * 10, "en" if k % 4 else "fr", f"s{k % 3}") for k in range(400)] + [(900, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    mixed = mix_sources(docs, levels, {"lang": {"fr": 1.0, "en": 1.0}}, total_share=1.0, max_epochs=1, seed=3).collect()
    by_lang = Counter()
    for r in mixed:
        by_lang[r.lang] += r.tokens
    assert by_lang["fr"] == 1000 and by_lang["en"] == 3000  # fr is used up; what it lacks goes to en
    twice = mix_sources(docs, levels, {"lang": {"fr": 1.0, "en": 1.0}}, total_share=1.0, max_epochs=3, seed=3).collect()
    by_lang = Counter()
    for r in twice:
        by_lang[r.lang] += r.tokens
    assert all(abs(v - 2000) <= 30 for v in by_lang.values())
    keys = [(r.doc.doc_id, r.epoch) for r in twice]
    assert len(keys) == len(set(keys))
    assert mix_sources(docs.limit(0), levels, {}, 1.0, 1, 3).count() == 0


def poured(budget, tree):
    """Leaf budgets of a tree of (weight, tokens) leaves and (weight, subtree) branches, child after child."""
    def room(node):
        weight, held = node
        return 0 if weight == 0 else held if not isinstance(held, dict) else sum(map(room, held.values()))

    open_nodes, given = {k: n for k, n in tree.items() if room(n) > 0}, dict.fromkeys(tree, 0.0)
    while open_nodes:
        whole = sum(n[0] for n in open_nodes.values())
        full = [k for k, n in open_nodes.items() if budget * n[0] / whole >= room(n)]
        for k in full or open_nodes:
            given[k] = room(tree[k]) if full else budget * tree[k][0] / whole
        budget -= sum(given[k] for k in full)
        open_nodes = {k: n for k, n in open_nodes.items() if full and k not in full}
    leaves = {}
    for k, (_, held) in tree.items():
        leaves |= {(k, *path): b for path, b in poured(given[k], held).items()} if isinstance(held, dict) else {(k,): given[k]}
    return leaves


def test_three_level_budgets_equal_a_plain_pour(spark):
    rng = np.random.default_rng(13)
    rows, tree = [], {}
    for a in "ab":
        for b in "cde":
            for c in "fghi"[:int(rng.integers(1, 5))]:
                tokens, weights = int(rng.integers(1, 300)), {x: [0.0, 1.0, 2.0, 5.0][ord(x) % 4] for x in (a, b, c)}
                rows.append((a, b, c, tokens, *weights.values()))
                tree.setdefault(a, (weights[a], {}))[1].setdefault(b, (weights[b], {}))[1][c] = (weights[c], 2 * tokens)
    supply = spark.createDataFrame(rows, "top string, mid string, leaf string, tokens long, top_weight double, mid_weight double, leaf_weight double")
    for total in (0, 50, 400, 1500, 100_000):
        got = {(r.top, r.mid, r.leaf): r.budget for r in leaf_budgets(supply, ["top", "mid", "leaf"], total, 2).collect()}
        expected = poured(total, tree)
        assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) <= 1 for k in got)


def test_drawn_prefix_equals_a_plain_cut(spark):
    rng = np.random.default_rng(14)
    rows = [(k, "w " * int(rng.integers(0, 20)), "en", f"s{k % 2}") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    drawn = mix_sources(docs, {"source": F.col("source")}, {"source": {"s0": 3.0}}, total_share=1.0, max_epochs=4, seed=5).collect()
    for source in ("s0", "s1"):
        own = {k: len(t.split()) for k, t, _, s in rows if s == source}
        budget = next(r.budget for r in drawn if r.source == source)
        whole, rest = divmod(budget, sum(own.values()))
        places = {r.doc_id: r.place for r in docs.where(F.col("source") == source).select(
            "doc_id", F.xxhash64("doc_id", F.lit(whole).cast("int"), F.lit(5)).alias("place")).collect()}
        expected = [(k, e) for k in own for e in range(whole)]
        for k in sorted(own, key=lambda k: (places[k], k)):
            if rest <= 0:
                break
            expected.append((k, whole))
            rest -= own[k]
        assert sorted((r.doc.doc_id, r.epoch) for r in drawn if r.source == source) == sorted(expected)


# Quality

def test_room_of_all_leaves_is_summed_without_a_window(spark):
    supply = spark.createDataFrame([("a", "x", 10, 1.0, 1.0), ("b", "y", 30, 1.0, 1.0)],
                                   "top string, leaf string, tokens long, top_weight double, leaf_weight double")
    budgets = leaf_budgets(supply, ["top", "leaf"], 100, 2)
    assert {r.leaf: r.budget for r in budgets.collect()} == {"x": 20, "y": 60}
    assert not re.search(r"sum\(room#\d+\) windowspec", budgets._jdf.queryExecution().toString())


def test_rising_steps_pool_neighbours():
    assert list(rising_steps(np.array([0.0, 3.0, 1.0, 4.0]), np.ones(4))) == [0.0, 2.0, 2.0, 4.0]


def test_quality_scores_separate_held_out_rows(spark):
    rng = np.random.default_rng(1)
    good = [" ".join("abcdefgh"[i] * (i + 1) for i in rng.integers(0, 8, 80)) + "." for _ in range(150)]
    bad = [" ".join("#$%&|*"[i] * 3 for i in rng.integers(0, 6, 80)) for _ in range(150)]
    docs = documents(spark, good + bad + ODD_TEXTS)
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(300)] + [(5, None)], "doc_id long, quality int")
    got = score_quality(docs, labels, learn=F.col("doc_id") % 5 != 0).collect()
    assert len(got) == 300 + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if not r.learned_from and r.doc_id < 300]
    assert np.mean([r.predicted == (r.doc_id < 150) for r in held]) > 0.95
    assert {r.score for r in score_quality(docs, labels.limit(0), learn=F.lit(True)).collect()} == {0.5}


@given(st.text(alphabet="ab \n\t#|", max_size=60))
@settings(max_examples=300, deadline=None)
def test_text_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = Counter(zip(words, words[1:], words[2:]))
    inside = {k + d for k in range(len(words) - 2) if triples[tuple(words[k:k + 3])] > 1 for d in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t")]
    assert text_counts(text) == (len(words), sum(map(len, words)), len(re.findall("[#|]", text)),
                                 len(lines) - len(set(lines)), len(inside))


def test_quality_rules_keep_trusted_like_text(spark):
    rng = np.random.default_rng(2)
    word = np.array("the of and to in is it on as for with that this from".split())
    good = [" ".join(rng.choice(word, 90)) + f" {k}" for k in range(80)]
    bad = [" ".join(f"@{x}@~" for x in rng.integers(0, 10_000, 90)) for _ in range(20)]
    docs = documents(spark, good + bad + ODD_TEXTS)
    trusted = spark.createDataFrame([(k,) for k in range(0, 80, 2)] + [(None,)], "doc_id long")
    got = {r.doc.doc_id: r for r in judge_quality(docs, trusted).collect()}
    assert all(got[k].kept for k in range(80)) and not any(got[k].kept for k in range(80, 100))
    assert got[100].base_failed and got[100].n_words == 0 and got[0].doc.kept == "k"
    assert judge_quality(docs.limit(0), trusted).count() == 0


def test_every_trusted_text_counts(spark, monkeypatch):
    docs = documents(spark, [f"{k} text number {k * k}" for k in range(40)])
    some, many = (spark.range(n).toDF("doc_id") for n in (40, 200_000))
    assert np.array_equal(ratio_table(docs, some, "doc_id", "text"), ratio_table(docs, many, "doc_id", "text"))
    half = spark.range(20).toDF("doc_id")
    at_once = ratio_table(docs, half, "doc_id", "text")
    assert np.ptp(at_once) > 0
    monkeypatch.setattr(quality_rules, "BROADCAST_IDS", 6)
    assert np.array_equal(at_once, ratio_table(docs, half, "doc_id", "text"))


def test_ratio_verdicts_equal_plain_counts(spark):
    rng = np.random.default_rng(12)
    texts = [" ".join(rng.choice(["stone", "river", "cloud", "<b>", "@@x", "zq9"], 80, p=[.3, .3, .2, *[.2 / 3] * 3] if k % 2 else None))
             for k in range(30)]
    judged = judge_quality(documents(spark, texts), spark.range(0, 30, 2).toDF("doc_id")).collect()
    grams = [Counter(quality_rules.text_buckets(t).tolist()) for t in texts]
    every, good = sum(grams, Counter()), sum(grams[::2], Counter())
    cells = 1 << quality_rules.HASH_BITS
    size, good_size = every.total() + cells / 2, good.total() + cells / 2
    for r in judged:
        own = grams[r.doc.doc_id]
        ratio = sum(n * np.log((good[g] + .5) / good_size * size / (every[g] + .5)) for g, n in own.items()) / own.total()
        assert r.ratio == pytest.approx(ratio) and r.kept == (not r.base_failed and ratio >= quality_rules.LEAST_RATIO)


# Pages

def test_main_text_without_furniture(spark):
    # Invented pages of one host, with unclosed tags, an advert, a notice and reader comments.
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><div id=c7 class='post p{0}'><h2>Title {0}</h2>"
            "<p><b>First &amp; {0}\n  line<p>Second<br>part</p><aside>Side</aside><ul><li>one<li>two</ul></div>"
            "<div class=comments><p>" + "Nice! " * 60 + "</p></div><form><p>Mail</p></form><footer>&copy; x</footer></body></html>")
    rows = [(k, "http://a.example/x", page.format(k)) for k in range(6)] + [(7, None, None), (8, "odd", ""), (9, "odd", "just text")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.doc.page_id: r.text for r in extract_main_text(df).collect()}
    assert got[3] == "Title 3\nFirst & 3 line\nSecond part\none\ntwo"
    assert got[7] == got[8] == "" and got[9] == "just text"


def test_furniture_words_in_wrappers_and_headings_keep_the_text(spark):
    # Invented pages, each on its own host.
    pages = {
        "<div class='content-sidebar-wrap'><main><article><h2 id=related-work>Related work</h2><p id=search>Text</p></article>"
        "<div class='sidebar'>Side</div></main></div>": "Related work\nText",
        "<div class=sidebar><article><p>Text</article></div><div class=site-footer>Foot</div>": "Text",
        "<form><div class=search><p>All the <b>text</b> of it</div></form><div class='ad-slot'>Buy</div>": "All the text of it",
        "<article><p>Text<div class=ad>Buy a lot more than the text</div></article>": "Text"}
    df = spark.createDataFrame([(f"http://h{k}.example/", f"<body>{html}</body>") for k, html in enumerate(pages)],
                               "url string, html string")
    assert [r.text for r in extract_main_text(df).orderBy("doc.url").collect()] == list(pages.values())


def test_text_spread_over_several_containers(spark):
    # Invented pages of one host; the last one has the others' container only as a teaser.
    page = "<body><div class=lead>Lead {0}</div><div class=text><p>{1}</div><div class=legal>All rights reserved</div></body>"
    pages = [page.format(k, f"Long text {k} " * 20) for k in range(5)]
    pages.append("<body><div class=text>Short</div><div class=story><p>" + "Story " * 50 + "</div></body>")
    df = spark.createDataFrame([(k, "http://a.example/", html) for k, html in enumerate(pages)], "page_id long, url string, html string")
    got = {r.doc.page_id: r.text for r in extract_main_text(df).collect()}
    assert got[3] == "Lead 3\n" + ("Long text 3 " * 20).strip()
    assert got[5] == "Short\n" + ("Story " * 50).strip()


@pytest.mark.parametrize("html,text", [
    ("<p>a<![hello[x]]>b</p>", "ab"), ("<p>Left <svg/>right <script>x</script>and <button>no</button>on<span class=ad>buy</span></p>", "Left right and on"),
    ("<article><header><h1>Headline</h1></header><p>T <math><mi>x</mi></math></p><section class=search><p>On searching</p></section></article>"
     "<header>Site</header>", "Headline\nT x\nOn searching"),
    ("<article><p>Text</article><div class=search>Find: <input></div>", "Text"), ('<p>1 < 2 &amp; 3 <a title="x>y">z</a>', "1 < 2 & 3 z"),
    ("<p>a</p><!-- never closed", "a"), ("<p>a</p><a href='x>b</a><p>c", "a\nb\nc")])
def test_odd_markup(html, text):
    assert main_text(html, None) == text


@pytest.mark.parametrize("html", ["<a " * 30_000, "<a x='>' " * 10_000, "<div>" * 60_000 + "x", "<b>" * 30_000 + "<h1>x" * 30_000, "<p>" + "</x>" * 60_000])
def test_malformed_pages_take_no_longer_than_others(html):
    begin = time.process_time()
    main_text(html, None)
    assert time.process_time() - begin < 10


@given(st.text(alphabet="<>/!-= 'ap&;\"", max_size=60))
@settings(max_examples=300, deadline=None)
def test_any_text_is_read_as_a_page(html):
    main_text(html, None)


@pytest.mark.parametrize("broadcast", [1_000_000, 0])
def test_pages_follow_a_plain_vote(spark, monkeypatch, broadcast):
    # Invented pages: containers that hold text on some pages and links on others, and one notice that all share.
    monkeypatch.setattr(html_extract, "BROADCAST_CHANGES", broadcast)
    rng = np.random.default_rng(10)
    rows = []
    for k in range(40):
        parts = [f"<div class=c{c}>" + (f"<a>link {k} {c}</a>" if rng.random() < .4 else f"<p>text {k} {c} " + "w " * int(rng.integers(1, 30))) + "</div>"
                 for c in rng.permutation([chr(97 + x) for x in range(6)])]
        others = "".join(f"<div class=x{chr(97 + x // 26)}{chr(97 + x % 26)}>other {k} {x}</div>" for x in range(60 if k % 3 == 0 else 0))
        rows.append((f"http://h{k % 3}.example/{k}", "<body>" + "".join(parts) + others + "<div class=note>All rights reserved</div></body>"))
    got = {r.doc.url: r.text for r in extract_main_text(spark.createDataFrame(rows, "url string, html string"), carry=["url"]).collect()}
    for host in range(3):
        held = [(url, html, html_extract.container_votes(html)) for url, html in rows if url.startswith(f"http://h{host}.")]
        by_path = {}
        for _, _, votes in held:
            for v in votes:
                by_path.setdefault(v["path"], []).append(v)
        keep = {}
        for path, votes in by_path.items():
            share = np.mean([v["named"] for v in votes])
            if len(votes) > 2 and len({v["sum"] for v in votes}) == 1 and len({v["whole"] for v in votes}) > 1:
                keep[path] = False
            elif share != .5:
                keep[path] = bool(share > .5)
        for url, html, _ in held:
            assert got[url] == main_text(html, [{"path": p, "keep": k} for p, k in keep.items()])
            assert "reserved" not in got[url]


# Language

def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(3)
    words = {"aa": "kato miru sena toku rami".split(), "bb": "schlo brunz ptark gwelf strom".split()}
    rows = [(k, " ".join(rng.choice(words[lang], 20)), lang) for k, lang in enumerate(["aa", "bb"] * 150)]
    rows += [(1000, None, "aa"), (1001, "12 34 !", "bb"), (1002, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_language(docs, learn=F.col("doc_id") % 4 != 2).collect()}
    assert np.mean([got[k].lang_pred == lang for k, _, lang in rows[:300] if k % 4 == 2]) > 0.97
    assert {got[k].lang_pred for k in (1000, 1001, 1002)} == {"und"}
    assert {r.lang_pred for r in identify_language(docs, learn=F.lit(False)).collect()} == {"und"}


def test_rare_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "FIT_ROWS", 600)
    rng = np.random.default_rng(4)
    words = {"aa": "kato miru sena toku rami".split(), "bb": "schlo brunz ptark gwelf strom".split(),
             "cc": "quixe voujy waxou yqua jouxi".split()}
    langs = ["aa", "bb"] * 1500 + ["cc"] * 40
    docs = spark.createDataFrame([(k, " ".join(rng.choice(words[lang], 20)), lang) for k, lang in enumerate(langs)],
                                 "doc_id long, text string, lang string")
    got = identify_language(docs, learn=F.col("doc_id") % 4 != 2).where("not learned_from").collect()
    assert all(r.lang_pred == langs[r.doc_id] for r in got if r.doc_id >= 3000)
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in got]) > 0.97


def test_language_quota_keeps_the_bound():
    assert language_id.language_quota([1000, 1000, 40], 600) == 280
    assert language_id.language_quota([10, 20], 600) == 600 and language_id.language_quota([], 600) == 600


# Packing

@pytest.mark.parametrize("limits", [Limits(), Limits(tokens=64, segments=3, loss_tokens=40)])
def test_packing_is_a_partition_of_all_tokens(spark, limits):
    texts = ODD_TEXTS + [f"short text {k}" * (k % 9) for k in range(60)] + ["<|endoftext|> is text"]
    docs = documents(spark, texts).withColumn("learn", F.col("doc_id") % 3 != 0)
    pieces = pack_documents(docs, vocabulary_path(), limits, loss_col="learn").collect()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for k, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)
        ids = [i for p in own for i in p.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, dtype="<u4").tobytes()) and p.doc_tokens == len(ids) for p in own)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    for held in sequences.values():
        held.sort(key=lambda p: p.offset)
        assert [p.offset for p in held] == list(np.cumsum([0] + [p.length for p in held[:-1]]))
        assert sum(p.length for p in held) <= limits.tokens and len(held) <= limits.segments
        assert sum(p.loss_tokens for p in held) <= limits.loss_tokens


def test_both_vocabulary_files_agree():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = load_encoding(vocabulary_path())
    for text in ("", "a  b\r\n\tc", "don't 12½ ٣ \u00a0\u2003x", "日本語 😀‍👩", "\x00\x85 ", "İß ŒÆ", "x <|endoftext|>y", "<|endoftext|><|endoftext|> "):
        assert encoding.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("count", [9_999, 10_000, 1_000_000, 5_000_000])
def test_very_long_white_space(count):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = load_encoding(vocabulary_path())
    short = count <= 10_000
    for text in (" " * count, "a" + " " * count + "b", *((" " * count + "\n<b", "x\u3000" + "\n " * count + "<|endoftext|>" + "\t" * count + "é",
                                                          "\x1c" * 9 + "\x85" * count + " \x1c") if short else ())):
        assert token_ids(encoding, text) == tokenizer.encode(text, add_special_tokens=False).ids


# Near duplicates

def brute_groups(sets, percent):
    low = {k: k for k in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low[a] = low[b] = min(low[a], low[b])
    return low


@given(st.lists(st.sets(st.integers(0, 14), min_size=1, max_size=12), min_size=1, max_size=14), st.sampled_from([60, 80, 85]))
@settings(max_examples=300, deadline=None)
def test_prefix_tree_finds_every_group(sets, percent):
    low = {k: k for k in range(len(sets))}
    for a, b in linked(((k, sorted(s), len(s)) for k, s in enumerate(sets)), percent):
        old, new = max(low[a], low[b]), min(low[a], low[b])
        low = {k: new if v == old else v for k, v in low.items()}
    assert low == brute_groups(dict(enumerate(sets)), percent)


@pytest.mark.parametrize("tree_items", [3_000_000, 50])
def test_near_duplicate_groups(spark, monkeypatch, tree_items):
    monkeypatch.setattr(jaccard_join, "TREE_ITEMS", tree_items)
    monkeypatch.setattr(jaccard_join, "TREE_SETS", 4)
    rng = np.random.default_rng(5)
    base = [[f"W{x}" for x in rng.integers(0, 500, 60)] for _ in range(4)]
    texts = list(ODD_TEXTS)
    for k in range(60):
        words = list(base[k % 4])
        for at in rng.integers(0, 60, k % 5):
            words[at] = f"new{k}"
        texts.append(" ".join(words).upper() if k % 2 else "  ".join(words))
    got = {r.doc_id: r for r in jaccard_join.jaccard_groups(documents(spark, texts), width=4, percent=80).collect()}
    sets = {}
    for k, text in enumerate(texts):
        w = (text or "").lower().split()
        sets[k] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    expected = brute_groups(sets, 80)
    assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == {k: (len(sets[k]), expected[k]) for k in sets}


def test_copies_of_unrelated_texts_are_no_candidates(spark):
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 100_000, 60)) for _ in range(100)]
    sets = jaccard_join.set_starts(documents(spark, texts * 2).select(F.col("doc_id").alias("id"), "text"), 5, 80)
    same = sets.groupBy("s1", "s2").agg(F.min("id").alias("rep"), F.first("n").alias("n"))
    assert jaccard_join._likely(sets, same).count() == 0


# Revisits

def test_revisits_take_the_latest_earlier_response(spark):
    def record(k, url, hour, kind, tag=None, status=200, digest=None, extra=()):
        headers = ([("ETag", tag)] if tag else []) + list(extra)
        return (k, url, None if hour is None else f"2026-01-01 {hour:02}:00:00", kind, status, digest, headers)

    rows = [record(1, "http://www.a.example/p/", 1, "response", '"x"', extra=[("Server", "s"), ("Date", "old")]),
            record(2, "https://a.example/p?utm_source=q#f", 2, "revisit", 'W/"x"', 304, extra=[("Date", "new"), ("Server", "z")]),
            record(3, "http://a.example/p", 9, "response", '"y"'), record(4, "http://a.example/p", 20, "revisit", '"x"', 304),
            record(5, "http://a.example/p", 1, "revisit", '"x"', 304), record(6, None, 5, "revisit"),
            record(7, "http://a.example/p", None, "revisit"), record(8, "http://a.example/p", 10, "response", status=500),
            record(9, "http://a.example/p", 21, "revisit")]
    df = spark.createDataFrame(rows, "record_id long, url string, captured_at string, kind string, status int, digest string, "
                                     "headers array<struct<name:string,value:string>>").withColumn(
        "captured_at", F.col("captured_at").cast("timestamp"))
    got = {r.record_id: r for r in resolve_revisits(df).collect()}
    assert {k: (r.source_id, r.outcome) for k, r in got.items()} == {
        2: (1, "resolved"), 4: (3, "changed"), 5: (None, "missing"), 6: (None, "missing"), 7: (None, "missing"),
        9: (3, "unverified")}
    assert {tuple(h) for h in got[2].headers} == {("ETag", 'W/"x"'), ("Server", "s"), ("Date", "new")}
    assert resolve_revisits(df.limit(0)).count() == 0


def test_revisits_equal_a_plain_search(spark):
    rng = np.random.default_rng(15)
    start = dt.datetime(2026, 1, 1)
    rows = [(k, f"http://{'abc'[rng.integers(0, 3)]}.example/", start + dt.timedelta(hours=int(rng.integers(0, 60))),
             "response" if rng.random() < .4 else "revisit", int(rng.choice([200, 200, 404])), "xy"[rng.integers(0, 2)]) for k in range(300)]
    df = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp_ntz, kind string, status int, digest string").withColumn(
        "headers", F.expr("cast(array() AS array<struct<name:string,value:string>>)"))
    got = {r.record_id: (r.source_id, r.outcome) for r in resolve_revisits(df).collect()}
    expected = {}
    for k, url, at, kind, _, digest in rows:
        if kind == "revisit":
            _, source, known = max(((a, i, d) for i, u, a, t, s, d in rows if t == "response" and s == 200 and u == url and a < at),
                                   default=(None, None, None))
            expected[k] = (source, "missing" if source is None else "resolved" if known == digest else "changed")
    assert got == expected


def test_canonical_url(spark):
    urls = ["HTTP://user@WWW.A.example:80/Path/?b=2&a=1&utm_medium=x#top", "//a.example/Path?a=1&b=2", "not a url", None]
    df = spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u")))
    assert [r[0] for r in df.collect()] == ["a.example/Path?a=1&b=2"] * 2 + [None, None]


# Exact duplicates

@pytest.mark.parametrize("largest", [False, True])
def test_exact_duplicates(spark, largest):
    texts = ODD_TEXTS + [f"text {k % 7}" for k in range(50)] + ["hot text"] * 900
    got = exact_duplicates(documents(spark, texts), keep_largest=largest).collect()
    groups = {}
    for k, t in enumerate(texts):
        groups.setdefault(t or "", []).append(k)
    pick = max if largest else min
    assert len(got) == len(texts)
    for r in got:
        same = groups[r.doc.text or ""]
        assert (r.keep_id, r.group_size, r.kept) == (pick(same), len(same), r.doc.doc_id == pick(same))
        assert r.text_sha256 == hashlib.sha256((r.doc.text or "").encode()).hexdigest()
    assert exact_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_repeated_rows_leave_one(spark):
    row = documents(spark, ["same"])
    assert exact_duplicates(row.unionByName(row)).where("kept").count() == 1


# Odd tables

def test_empty_tables_give_no_rows(spark):
    docs = documents(spark, ["a"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert score_quality(docs, labels, learn=F.lit(True)).count() == 0
    assert identify_language(docs, learn=F.lit(True)).count() == 0
    assert pack_documents(docs, vocabulary_path()).count() == 0
    assert jaccard_join.jaccard_groups(docs).count() == 0
    assert jaccard_join.drop_near_duplicates(docs).count() == 0
    assert extract_main_text(pages).count() == 0


def test_null_ids_repeated_rows_and_clashing_columns(spark):
    # Columns named like ones that operators make, a null id and a repeated row.
    names = ("n items rep token code head run tokens place slice budget whole score label statistics path host winner "
             "epoch learned_from ratio component_id").split()
    rows = [(1, "one two three four five six", "en", "s", "u", "<p>x</p>"), (1, "one two three four five six", "en", "s", "u", "<p>x</p>"),
            (None, None, None, None, None, None), (2, "", "fr", None, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, url string, html string")
    docs = docs.select("*", *[F.lit("?").alias(c) for c in names])
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1)], "doc_id long, quality int")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    for got in (score_quality(docs, labels, learn=F.lit(True)), identify_language(docs, learn=F.lit(True)),
                judge_quality(docs, labels), exact_duplicates(docs), extract_main_text(docs), jaccard_join.jaccard_groups(docs)):
        assert len(got.collect()) == 4
    assert pack_documents(docs, vocabulary_path()).agg(F.sum("length")).first()[0] == 2 * 7 + 2
    assert mix_sources(docs, levels, {}, 1.0, 1, 3).where("tokens > 0").count() == 2
    assert jaccard_join.drop_near_duplicates(docs).columns == docs.columns
