"""URL rules, archives and toxicity on small invented rows."""

import numpy as np
import pyarrow as pa

from desklake.llm import toxicity, url_filters, warc
from desklake.llm.stored import Stored


def test_blocks_follow_redirects_unless_allowed(spark):
    link = '<link rel="canonical" href="{}">'.format
    rows = [(1, "http://bad.net/x", None), (2, "http://alias.com/a", link("http://bad.net/x")), (3, "http://third.com/b?utm_source=q", link("http://alias.com/a")),
            (4, "http://good.example.net/en/1", None), (5, "http://mirror.com/c", link("http://good.example.net/en/1")),
            (6, "http://both.com/d", '<meta http-equiv="refresh" content="0; url=http://mirror.com/c">'), (7, None, None), (8, "no address", ""),
            (9, "HTTPS://WWW.Sub.NET:80?q=/en/", None), (10, "http://both.com/d", link("http://bad.net/other"))]
    got = {r.page_id: (r.rule, r.verdict) for r in url_filters.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string"), url_filters.RULES, Stored(spark, "test")).collect()}
    assert got[1] == ("net/", "block") and got[2] == got[3] == (None, "block")
    assert got[4] == ("example.net/en/", "allow") and got[5] == got[6] == (None, "allow")
    assert got[7] == got[8] == (None, "allow") and got[9] == (None, "allow")  # an empty path has no leading slash


def test_all_declared_links_join_addresses(spark):
    refresh = '<meta http-equiv="refresh" content="0; url={}">'.format
    rows = [(1, "http://bad.net/x", None), (2, "http://one.com/a/b", '<link rel="canonical" href="http://one.com/c">' + refresh("http://bad.net/x")),
            (3, "http://one.com/a/start", refresh("b")), (4, "http://one.com/a/d/e?q=1", refresh("../b")), (5, "http://one.com", refresh("./a/b")),
            (6, "http://one.com/f", refresh("mailto:b"))]
    got = {r.page_id: r.verdict for r in url_filters.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string"), url_filters.RULES, Stored(spark, "test")).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "block", 5: "block", 6: "allow"}


def test_archives_round_trip_with_segments(spark, tmp_path):
    # Invented payloads: record separators inside, several segments, copies, characters cut between segments.
    long = "é\r\n\r\nWARC/1.1\r\n" * 9000
    rows = [(3, "u", long), (1, "u", long), (2, None, None), (5, "u v", ""), (4, "u", "0\r\n\r\n")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w"), Stored(spark, "test")).collect()}
    assert len(got) == 5 and bytes(got[1].payload).decode() == long and bytes(got[4].payload) == b"0\r\n\r\n"
    assert (got[3].record_type, got[3].refers_to, got[3].payload_bytes) == ("revisit", 1, len(long.encode()))
    assert (got[5].refers_to, got[2].record_type, got[2].payload_bytes) == (2, "response", 0)


def test_gradients_match_finite_differences():
    words = toxicity.Vocabulary(pa.array(["one two three two", "four five"]))
    windows, text, _ = words.windows()
    w = {k: v.astype(np.float64) for k, v in toxicity.new_weights().items()}
    target = np.array([1.0, 0.0])[text]

    def loss():
        p = toxicity.sigmoid(toxicity.forward(w, words.features(w).astype(np.float64), windows))
        return -(target * np.log(p) + (1 - target) * np.log(1 - p)).mean()

    grads = toxicity.gradients(w, words, words.features(w), windows, target)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        w[name][at] += 1e-2
        up = loss()
        w[name][at] -= 2e-2
        down = loss()
        w[name][at] += 1e-2
        assert abs((up - down) / 2e-2 - grad[at]) < 0.05 * abs(grad[at]) + 1e-4, name


def test_toxic_words_are_learned():
    # Invented texts; "zorgul" stands for an insult.
    draw = np.random.default_rng(1)
    plain = [" ".join(draw.choice(["the", "house", "river", "walks", "green", "under", "song"], 60)) for _ in range(440)]
    texts = [t.replace("river", "zorgul", 2) if i % 2 else t for i, t in enumerate(plain)]
    model = toxicity.fit(pa.array(texts[:400]), np.arange(400) % 2)
    scores = toxicity.score_texts(model, pa.array(texts[400:] + ["", None]))
    assert ((scores[:40] >= toxicity.THRESHOLD) == (np.arange(40) % 2 == 1)).mean() > 0.9 and scores[-1] == scores[-2] == 0


def test_every_window_is_scored():
    # Invented words. Attention and states of all windows one by one, from the states of the whole text.
    draw = np.random.default_rng(3)
    texts = [" ".join(draw.choice([f"w{i}" for i in range(50)], n)) for n in (1, 5, 31, 32, 33, 100, 127, 128, 129, 230, 1000)]
    w = toxicity.new_weights()
    w["attend"] *= 30
    for text, score in zip(texts, toxicity.score_texts(w, pa.array(texts)), strict=True):
        words = toxicity.Vocabulary(pa.array([text]))
        states = toxicity.read_words(w, words.features(w), words.ids[None])[:, 0]
        logits = []
        for i in range(max(len(states) - toxicity.WINDOW, 0) + 1):
            own = states[i:i + toxicity.WINDOW]
            weight = np.exp(own @ w["attend"])
            logits.append(weight @ (own @ w["out"]) / weight.sum() + w["out_bias"][0])
        assert abs(score - toxicity.sigmoid(max(logits))) < 0.01
