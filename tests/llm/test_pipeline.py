"""The corpus pipeline from documents to packed sequences, on texts made up here."""

import random

import corpus_pipeline
from postpulse.llm.texts import stored


def test_pipeline_end_to_end(spark):
    rng = random.Random(11)
    words = ["river", "stone", "light", "carry", "under", "seven", "paper", "window", "quiet", "market", "letter", "garden"]
    say = lambda n: " ".join(rng.choice(words) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n)) + "."
    texts = {i: "\n".join(say(12) for _ in range(12)) for i in range(60)}
    texts[60] = texts[0]
    texts[61] = texts[1] + " Two more."
    texts[62] = "spam " * 300
    texts[63] = texts[2][:700] + " write to jane.doe@mail.org or call +49 30 1234567 " + say(60)
    texts[64], texts[65] = None, ""
    frame = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs = stored(frame, "pipeline-test")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stored(stage(spark, docs, ""), "pipeline-test")
        if name != "packing":
            assert after.columns == frame.columns
            kept[name] = {r.doc_id: r.text for r in after.collect()}
        docs = after
    assert set(kept["quality rules"]) == set(range(62)) | {63}
    assert set(kept["near copies"]) == set(range(60)) | {63}
    clean = kept["personal data"]
    assert "<email> or call <phone>" in clean[63] and clean[5] == texts[5]
    # Every id of every document lies in exactly one piece.
    pieces = {}
    for r in docs.collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
    assert set(pieces) == set(kept["near copies"])
    for own in pieces.values():
        own = sorted(own)
        assert own[0][0] == 0 and [a + n for a, n in own[:-1]] == [a for a, _ in own[1:]]
