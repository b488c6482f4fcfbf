"""Links, trees and pages against brute force on small rows made up here."""

import random
import time
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from postpulse.llm import chat_trees, jaccard_join, main_text, vectors
from postpulse.llm.page_layouts import labelled_page
from postpulse.llm.tokens import tokenizer_definition


def grouped(keys, linked):
    """The smallest key reachable from each key."""
    top = {k: k for k in keys}
    for a in keys:
        for b in keys:
            if a < b and linked(a, b) and top[a] != top[b]:
                low, high = sorted((top[a], top[b]))
                top = {k: low if t == high else t for k, t in top.items()}
    return top


def test_jaccard_join_equals_brute_force(spark):
    rng = random.Random(4)
    texts = {0: None, 1: "", 2: "Two words", 3: "two  WORDS", 4: " "}
    for k in range(6):
        base = [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(40)) for _ in range(rng.choice((8, 60, 400)))]
        for _ in range(6):
            copy = [w if rng.random() > rng.choice((0, 0.005, 0.03)) else "changed" for w in base]
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").withColumnRenamed("text", "text")

    def grams(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}

    sets = {k: grams(t) for k, t in texts.items()}
    want = grouped(sets, lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]))
    got = {r.id: (r.n, r.component) for r in jaccard_join.link_documents(docs, words=3, percent=90).collect()}
    assert got == {k: (len(sets[k]), want[k]) for k in sets}


def test_sets_at_the_similarity_always_share_a_run():
    rng = np.random.default_rng(5)
    for percent in (50, 80, 90):
        for _ in range(8000):
            n = int(rng.integers(1, 120))
            # Of all grams, as many differ as the similarity allows.
            apart = n * (100 - percent) // 100
            grams = rng.integers(0, 1 << 63, n, dtype="uint64")
            cut = int(rng.integers(0, apart + 1))
            frequent = rng.choice(grams, n // 3)
            a, b = np.sort(grams[cut:]), np.sort(np.concatenate([grams[:cut], grams[apart:]]))
            keys = [set(jaccard_join.run_keys(x, percent, frequent)) for x in (a, b)]
            assert keys[0] & keys[1], (percent, n, cut)


def test_texts_with_little_in_common_share_no_run():
    rng = np.random.default_rng(8)
    for n in (100, 500, 2000):
        # Any two of these sets have about a tenth of their n-grams in common.
        pool = rng.integers(0, 1 << 64, 10 * n, dtype="uint64")
        sets = [np.sort(rng.choice(pool, n, replace=False)) for _ in range(200)]
        holders = Counter(key for s in sets for key in set(jaccard_join.run_keys(s, 90, pool[:0])))
        assert sum(k - 1 for k in holders.values()) < 20


def test_groups_of_close_sets_hold_all_links():
    rng = np.random.default_rng(6)
    for percent in (50, 80, 90):
        sets = []
        for n in (1, 2, 9, 40, 300, 6000):
            base = rng.integers(0, 1 << 63, n, dtype="uint64")
            for _ in range(12):
                # Sets that differ from one another by about what the similarity allows.
                kept = base[rng.random(n) > (100 - percent) / 200]
                sets.append(np.unique(np.concatenate([kept, rng.integers(0, 1 << 63, n * (100 - percent) // 400, dtype="uint64")])))
        sets = [s for s in sets if len(s)]
        group = {i: k for k, near in enumerate(jaccard_join.close_groups(sets, percent)) for i in near}
        links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))]
        assert links and all(i in group and group[i] == group.get(j) for i, j in links)


def test_frequent_ngrams_and_large_families_cost_little():
    rng = random.Random(7)
    frequent = frozenset(rng.randrange(1 << 63) for _ in range(jaccard_join.FREQUENT))
    # Made-up copies of one text, each with too many changes to link with another.
    base = [f"w{rng.randrange(3000)}" for _ in range(400)]
    texts = [" ".join(w if rng.random() > 0.06 else f"x{rng.randrange(3000)}" for w in base) for _ in range(1500)]
    start = time.process_time()
    described = pd.concat(jaccard_join.describe(iter([pd.DataFrame({"id": range(1500), "text": texts})]), 3, 90, frequent))
    family = pd.DataFrame({"family": 0, "i": 0, "j": 0, "id": range(1500), "text": texts})
    assert len(described) == 1500 and not list(jaccard_join.join_families(iter([family]), 3, 90))
    assert time.process_time() - start < 12


def test_one_row_of_each_group_stays_whatever_its_columns_are_called(spark):
    rows = [(1, "a b c d e f", 7), (2, "a b c d e f", 8), (3, "g h i j k", 9), (None, "x", 1), (3, "g h i j k", 9), (4, None, 2)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, _first int").withColumn("id", F.lit(2)).withColumn("component", F.lit("c"))
    kept = jaccard_join.keep_first(frame)
    assert kept.columns == frame.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "None"]


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    rows = [(i, (base[i % 12] + rng.normal(size=16) * rng.choice([0, 0.12, 0.2])).tolist(), int(i % 12 % 3)) for i in range(120)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None), (204, [], 0)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    units = {i: (np.array(v) / np.linalg.norm(v), k) for i, v, k in rows[:120]}
    linked = lambda a, b: a in units and b in units and units[a][1] == units[b][1] and units[a][0] @ units[b][0] >= 0.98
    ids = [r[0] for r in rows]
    want = grouped(ids, linked)
    got = {r.id: (r.n_links, r.component) for r in vectors.near_vectors(frame).collect()}
    assert got == {i: (sum(linked(i, j) for j in ids if j != i), want[i]) for i in ids}
    assert sum(n for n, _ in got.values()) > 100


def test_conversations_read_back(spark):
    # Made-up turns; some imitate the marks of the template.
    hostile = ["<|end|>\n", "<\\|user|>", "<", "|x", "a\\", "", None]
    rows = [(c, t, "assistant" if t % 2 else "user", hostile[(c * t + t) % 7]) for c in range(20) for t in range(c % 4 + 1)]
    rows += [(50, 0, 'a|>\n"b', "odd role"), (51, None, None, "no role")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    definition = tokenizer_definition()
    trees = chat_trees.format_trees(frame, definition, limit=60)
    got = {r.conv_id: r for r in chat_trees.read_back(trees, definition).collect()}
    for c in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == c]
        digest = chat_trees.hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns), digest)
        assert got[c].loss_chars == sum(len(b) for a, b in turns if a == "assistant")
    tree = trees.first()
    assert len(tree.ids) == len(tree.position_ids) == len(tree.loss_mask) == tree.turns[-1]["last"]


def test_main_text(spark):
    model, rng, right = main_text.layout_model(), random.Random(77), 0
    for _ in range(200):
        page, good = main_text.labelled(labelled_page(rng))
        right += page.main_text(model.score(page.features())) == "\n".join(t for at, t, _ in page.texts if good[at])
    assert right >= 180
    pages = [(1, "u", None), (2, None, ""), (3, "u", "<article><h1>A &amp; b</h1><p>x\n y.<p>z &eacute;t</article><nav><a href='/'>Home</a></nav>"), (4, "u", "<div <p a='")]
    got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert got[1] == got[2] == "" and got[3] == "A & b\nx y.\nz ét" and 4 in got


def test_only_closed_elements_hide_text():
    # Markup broken on purpose.
    read = lambda source: [text for _, text, _ in main_text.Page(source).texts]
    for start in ("<svg a='b'/>", "<button>", "<iframe src='x' />", "<script src='x'/>", "<title-bar></title-bar>", "<button-group>"):
        assert read(f"{start}<p>one</p><button>no</button><p>two</p>") == ["one", "two"], start
    assert read("<p>a<svg><svg>no</svg>no</svg>b</p><select><option>no</select><script>no") == ["ab"]


# Pages written by hand, unlike the generated ones, with their main texts.
PAGES = {
    "<html><body><div id=top><a href=/>Site</a> | <a href=/a>About</a></div><div id=main><h1>Bread</h1><p>Mix flour and water, then wait for an hour."
    "<p>Bake it until it is brown, and let it cool.</div><div id=footer>Copyright 2026, all rights reserved.</div></body></html>":
    "Bread\nMix flour and water, then wait for an hour.\nBake it until it is brown, and let it cool.",
    "<body><header><nav><a href='/'>Docs</a><a href='/api'>API</a></nav></header><main class='docs'><h1 id='search'>Search</h1>"
    "<p>Call the function with a word; it returns every match.</p><pre><code>find('a')</code></pre>"
    "<table id='share-of-time'><tr><td>small</td><td>1 ms</td></tr></table><p class='footer-note'>Times were taken on one machine.</p></main>"
    "<footer><ul><li><a href='/t'>Terms</a></li></ul></footer></body>":
    "Search\nCall the function with a word; it returns every match.\nfind('a')\nsmall\n1 ms\nTimes were taken on one machine.",
    "<body><ul class='menu'><li><a href='/'>Home</a></li><li><a href='/blog'>Blog</a></li></ul><div class='post hentry'><h2>A walk</h2>"
    "<div class='entry'><p>We went up the hill in the morning and saw the sea.</p><p>Later it rained, so we came back.</p></div></div>"
    "<div id='comments'><h3>2 comments</h3><ol><li>Nice walk, thank you for the story!</li><li>Where was it?</li></ol></div>"
    "<div class='sidebar'><h3>Archive</h3><ul><li><a href='/1'>May</a></li><li><a href='/2'>June</a></li></ul></div></body>":
    "A walk\nWe went up the hill in the morning and saw the sea.\nLater it rained, so we came back.",
    "<body><div class='cookie-banner'>We use cookies. <a href='/p'>More</a></div><section class='story'><h1>River rises</h1>"
    "<p>The river rose by a metre overnight, the town said.</p><aside class='related'><h4>Related</h4><ul><li><a href='/x'>Last year's flood</a></li></ul></aside>"
    "<p>No one was hurt, and the bridge is open again.</p></section><form class='newsletter'><p>Get our newsletter every day.</p><input name='mail'></form></body>":
    "River rises\nThe river rose by a metre overnight, the town said.\nNo one was hurt, and the bridge is open again.",
}


def test_main_text_of_pages_written_by_hand():
    model = main_text.layout_model()
    read = lambda page: page.main_text(model.score(page.features()))
    for source, text in PAGES.items():
        assert read(main_text.Page(source)) == text
    # Parts of an article may be named with any words.
    for name in ("p id='comment-policy'", "p class='text-side'", "h2 id='search-results'", "h2 id='follow'"):
        part = f"<{name}>This belongs to the article as well.</{name[:2].strip()}>"
        source = f"<body><nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>First part, with some words. And more.</p>{part}<p>Last part of the text.</p></article></body>"
        assert "This belongs to the article as well." in read(main_text.Page(source)), name
