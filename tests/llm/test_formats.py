"""Chat formatting, web archives, page texts, mixing, sharding and toxicity on rows made up here."""

import base64
import hashlib
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rentsignal.llm import chat_format, html_text, mixing, sharding, toxicity, warc
from rentsignal.session import fresh_dir

# Texts full of the formats' own marks, made up to confuse their readers.
TRICKY = ["\\### Assistant: </turn> ok", "#####", "\\", "<</turn>/turn>", "</turn", "x:\n: ", "", "é\r\n\r\n"]


def test_marked_turns_read_back():
    turns = [(t, u) for t in TRICKY for u in TRICKY]
    assert list(chat_format.read_turns(chat_format.marked_turns(turns))) == turns


def test_long_conversation_and_loss_spans(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", TRICKY[i % 8]) for i in range(90)] + [(2, None, None, None), (2, 0, "assistant", "b"), (2, 0, "assistant", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    pieces = chat_format.format_conversations(turns).collect()
    assert not any(p["rewrites"] for p in pieces)
    one = sorted((p for p in pieces if p["conversation"] == 1), key=lambda p: p["place"])
    assert "".join(p["piece"] for p in one) == chat_format.marked_turns([(r[2], r[3]) for r in rows[:90]])
    assert [chat_format.unescape(p["piece"][p["start"]:p["stop"]]) for p in one] == [r[3] for r in rows[:90]]
    back = {r["conversation"]: r for r in chat_format.read_back(chat_format.format_conversations(turns)).collect()}
    assert back[2]["n_turns"] == 3 and back[2]["loss_sha256"] == hashlib.sha256(b"bb").hexdigest()


def test_rewriting_template_is_detected(spark):
    def last_only(messages):
        return "".join(f"[{text if i == len(messages) - 1 else '...'}]" for i, (_, text) in enumerate(messages))
    turns = spark.createDataFrame([(1, i, "user", f"text {i}") for i in range(3)], "conv_id long, turn long, role string, text string")
    found = chat_format.format_conversations(turns, template=last_only).collect()
    assert [p["rewrites"] for p in sorted(found, key=lambda p: p["place"])] == [False, True, True]


def test_template_sees_all_earlier_turns(spark):
    def numbered(messages):
        assert not messages or messages[0][0] == "user"
        return "".join(f"{i}. {role}: {text}\n" for i, (role, text) in enumerate(messages))

    def forgetful(messages):  # drops the first turn's text from the 51st turn on
        return "".join(f"[{text if i or len(messages) <= 50 else ''}]" for i, (_, text) in enumerate(messages))

    rows = [(1, i, "assistant" if i % 2 else "user", f"text {i}") for i in range(80)]  # made up
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = sorted(chat_format.format_conversations(turns, template=numbered).collect(), key=lambda p: p["place"])
    assert "".join(p["piece"] for p in found) == numbered([r[2:] for r in rows]) and not any(p["rewrites"] for p in found)
    assert [p["piece"][p["start"]:p["stop"]] for p in found] == [r[3] for r in rows]
    found = chat_format.format_conversations(turns, template=forgetful).collect()
    assert [p["place"] for p in found if p["rewrites"]] == [50]


@pytest.mark.parametrize("length", [1, 2, 3, 7, 20])
def test_false_declaration_is_found(spark, length):
    def numbered(messages):  # turns from the sixth on depend on their place
        return "".join(f"{max(i, 5)}. {role}: {text}\n" for i, (role, text) in enumerate(messages))

    rows = [(c, i, "user", f"text {i}") for c in (1, 2) for i in range(length)]  # made up
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    honest = chat_format.format_conversations(turns, template=numbered).collect()
    assert sorted(chat_format.format_conversations(turns, template=chat_format.turn_by_turn(lambda m: numbered(m))).collect()) == sorted(honest)


def test_turns_without_conversation_are_kept(spark):
    turns = spark.createDataFrame([(None, 0, "user", "a"), (None, 1, "assistant", "b"), (1, 0, "user", "c")], "conv_id long, turn long, role string, text string")
    back = {r["conversation"]: r["n_turns"] for r in chat_format.read_back(chat_format.format_conversations(turns)).collect()}
    assert back == {None: 2, 1: 1}
    assert chat_format.read_back(chat_format.format_conversations(turns.limit(0))).count() == 0


@pytest.mark.parametrize("chunk", [7, 1 << 20])
def test_archives_round_trip(spark, chunk):
    texts = [*TRICKY, None, "x\r", "\r\n\r\nWARC/1.1\r\n\r\n", "é" * 50, "é" * 50, "\x00\n"]
    pages = spark.createDataFrame([(i, None if i % 2 else "http://a b/é\n", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    path = fresh_dir(spark, "archive-test")
    warc.write_pages(pages.repartition(3), path, chunk=chunk)
    chunks = warc.read_chunks(spark, path, size=chunk).collect()
    whole = {c["record_id"]: c for c in chunks if c["last"]}
    first = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        record = whole[f"<urn:page:{i}>"]
        origin = first.setdefault(data, i)
        assert (record["payload_bytes"], record["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert record["record_type"] == ("response" if origin == i else "revisit")
        if origin == i:
            parts = sorted((c["chunk"], bytes(c["payload"])) for c in chunks if c["record_id"] == f"<urn:page:{i}>")
            assert b"".join(p for _, p in parts) == data and all(len(p) <= chunk for _, p in parts) and record["intact"]
        else:
            assert record["refers_to"] == f"<urn:page:{origin}>"


def test_page_text_leaves_out_what_is_not_the_article(spark):
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><header><h1>Site</h1></header>
      <div id="cookie-notice">We use cookies</div><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul>
      <div class="content"><h2>Big &amp; new</h2><p>A first paragraph that is <b>long</b>
      enough to matter,<br>with <a href=x>a link</a>.<p>Short.</div>
      <div class="comments"><p>I disagree with this text for many reasons that I list at length here</div><footer>(c)</footer>"""
    rows = spark.createDataFrame([(1, page, "a"), (2, None, "b"), (3, "", "c"), (4, "a < b", "d")], "page_id long, html string, text string")
    got = {r["page_id"]: r["text"] for r in html_text.extract(rows).collect()}
    assert got == {1: "Big & new\nA first paragraph that is long enough to matter, with a link.\nShort.", 2: "", 3: "", 4: "a < b"}


LONG = "Some words of a long paragraph. " * 14


def test_page_text_keeps_headline_and_all_sections():
    section, short = f"<div>{f'<p>{LONG}</p>' * 4}</div>", f"<div>{f'<p>{LONG[:150]}</p>' * 2}</div>"
    page = f"<body><ul><li><a href=/>Home</a></ul><div><h1>Headline</h1>{section}<h2>Between</h2>{section}{short}<p>The end.</p></div></body>"
    long = LONG.strip()
    assert html_text.main_text(page).split("\n") == ["Headline", *[long] * 4, "Between", *[long] * 4, *[LONG[:150].strip()] * 2, "The end."]


@pytest.mark.parametrize("around", ["main", "body"])
def test_page_text_keeps_all_articles(around):
    page = f"<{around}><h1>Headline</h1><article><p>{LONG}<p>{LONG}</article><article><p>{LONG}</article></{around}><div><p>All rights reserved</div>"
    assert html_text.main_text(page).split("\n") == ["Headline", *[LONG.strip()] * 3]


@pytest.mark.parametrize("layout", ["class='content has-sidebar'", "class='site no-sidebar'", "class='post comments-open'", "id=sidebar-left"])
def test_page_text_survives_layout_names(layout):
    page = f"<body><div class='sidebar'><p>About us and our work</div><div {layout}><p>{LONG}<p>{LONG}</div><div id=comments><p>I disagree</div>"
    assert html_text.main_text(page).split("\n") == [LONG.strip()] * 2


def test_page_text_leaves_out_comments_longer_than_the_text():
    assert html_text.main_text(f"<body><div><p>{LONG}</div><div id=comments>{f'<p>No! {LONG}' * 5}</div>") == LONG.strip()


@pytest.mark.parametrize("attribute", ["title=it's", "title='a > b'", 'title="it\'s"', "data-x=5' 6\" tall", "class=social-history", "id=search-method"])
def test_page_text_keeps_paragraphs_with_odd_attributes(attribute):
    page = f"<nav>Home</nav><article><p {attribute}>First.</p><section {attribute}><p>{LONG}</p></section><p>Don't stop.</p></article>"
    assert html_text.main_text(page).split("\n") == ["First.", LONG.strip(), "Don't stop."]


@pytest.mark.parametrize("name", ["share", "ad-slot", "related-links", "newsletter"])
def test_page_text_leaves_out_asides_in_articles(name):
    assert html_text.main_text(f"<article><p>{LONG}</p><div class='{name}'><p>Buy now</p></div></article>") == LONG.strip()


@pytest.mark.parametrize("tags", ["<font>", "<font><p>x", "<center>", "<div>", "<b><div></b>", "<a title='"])
def test_unclosed_tags_take_time_in_proportion(tags):
    start = time.monotonic()
    html_text.main_text(tags * 100_000 + f"<p>{LONG}")
    assert time.monotonic() - start < 15


def test_page_text_keeps_formulas():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>"
    assert html_text.main_text(f"<article><p>{LONG}So {formula} holds.</article>") == f"{LONG}So x=2 holds."


def test_period_keeps_every_source_within_one_block(spark):
    shares = {"a": 5, "b": 1, "c": 3, None: 2}
    table = spark.createDataFrame([*shares.items(), ("none", 0)], "source string, share int")
    seen, total = Counter(), sum(shares.values())
    for row in mixing.period_order(table).orderBy("slot").collect():
        seen[row["source"]] += 1
        assert all(abs(seen[s] - w * (row["slot"] + 1) / total) < 1 for s, w in shares.items())
    assert seen == shares


def test_mixing_keeps_all_rows(spark):
    docs = spark.range(500).select("id", F.when(F.col("id") % 10 < 7, "a").when(F.col("id") % 10 < 9, "b").alias("source"), F.lit("x").alias("share"))
    shares = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "source string, share long")
    mixed = mixing.mix_sources(docs, "source", "id", F.lit(1), shares, 10).collect()
    assert sorted(r["id"] for r in mixed) == list(range(500))
    start = Counter(r["source"] for r in mixed if r["mix_slot"] < 9)
    assert start == {"a": 30, "b": 30, None: 30}
    assert max(Counter(r["mix_slot"] for r in mixed).values()) == 10


def test_shards_keep_the_order_of_the_mixture(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "b").otherwise("a").alias("source"),
                                   F.repeat(F.lit("x"), 20000).alias("text"))
    out = fresh_dir(spark, "mixture-test")
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(f"{out}/mixed")
    corpus_pipeline.shard(spark, spark.read.parquet(f"{out}/mixed"), "").write.parquet(f"{out}/sharded")
    rows = spark.read.parquet(f"{out}/sharded").select("doc_id", "source", "shard", "mix_slot").collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) == 400
    sources = {r["mix_slot"]: r["source"] for r in rows}
    weight, seen = 3 ** 0.5 / (1 + 3 ** 0.5), 0
    for slot in range(80):  # both sources have documents left up to there
        seen += sources[slot] == "a"
        assert abs(seen - weight * (slot + 1)) < 1.1


@pytest.mark.parametrize("shards", [1, 7, 40, 100])
def test_more_shards_move_rows_into_the_new_one_only(spark, shards):
    keys = spark.range(3000).select(F.when(F.col("id") > 2, F.col("id")).alias("key"))
    rows = sharding.assign_shards(keys, "key", shards, slot_col="slot").withColumn("grown", sharding.jump_shard("key", shards + 1)).collect()
    assert all(r["grown"] in (r["shard"], shards) and r["shard"] < shards for r in rows)
    assert abs(sum(r["grown"] != r["shard"] for r in rows) - 3000 / (shards + 1)) < 6 * (3000 / (shards + 1)) ** 0.5
    for shard, n in Counter(r["shard"] for r in rows).items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))


def test_toxicity_on_held_out_rows(spark):
    calm, rude = "the weather was fine and we went for a long walk", "you are a worthless idiot and a grumblefrog"
    # Both kinds come in all lengths, so that only their words tell them apart.
    rows = [(i, f"{rude if i % 4 == 0 else calm} number {i}" + " and so on" * (i // 4 % 30), int(i % 4 == 0)) for i in range(400)]
    rows += [(i, "" if i % 2 else "so on", 0) for i in range(400, 440)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    tests = [(0, "what a worthless idiot you are", "a"), (1, "we went for a walk", "a"), (2, None, "a"), (3, "", "a"), (4, "word " * 5000, "a")]
    got = {r["doc_id"]: r["score"] for r in model.add_score(spark.createDataFrame(tests, "doc_id long, text string, label string"), "text", "score").collect()}
    assert got[0] > 0.5 and all(0 <= got[i] < 0.5 for i in (1, 2, 3, 4))


def test_toxicity_without_labels_scores_the_base_rate(spark):
    none = toxicity.fit(spark.createDataFrame([(1, "a", None)], "doc_id long, text string, toxic int"))
    assert none.add_score(spark.range(1).select(F.lit("x").alias("text")), "text", "score").first()["score"] == 0


def test_rewrites_are_found_however_long_the_texts_are():
    @chat_format.turn_by_turn
    def forgetful(messages):  # declared to render every turn alone, but forgets the first of more than five
        return "".join(f"{role}:{text};" for role, text in messages[len(messages) > 5:])

    def rewrites(length):
        renderer = chat_format.Renderer(forgetful, True)
        for i in range(7):
            renderer.add(("user", str(i) * length))  # made-up turns
        renderer.verify()
        return [row[5] for row in renderer.ready]

    assert rewrites(1 << 20) == rewrites(3) and any(rewrites(3))
