"""Web pages, archived records and quoted mails. All of them are made up for the tests."""

import time

from marquee.llm import quotes, revisits, templates

PAGE = """<html><head><title>T</title></head><body><div class="x1">Our shop since 1999</div><nav><a href="/">Home</a></nav>
<div class="body">{}</div><div class="comments">nice!</div><script>var a = "</div>";</script></body></html>"""


def test_template_slots_are_told_apart(spark):
    rows = [(i, f"http://Shop.example/{i}", PAGE.format(f"<p>Story <b>num</b>ber {i}&amp;more<br>ends")) for i in range(5)]
    rows += [(9, None, None), (10, "http://other.example/", "<article><h1>Big</h1> <p>news &lt;now&gt;</article><footer>f</footer>")]
    found = {r.page_id: r.text for r in templates.main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {**{i: f"Story number {i}&more ends" for i in range(5)}, 9: "", 10: "Big news <now>"}


def test_names_of_the_layout_leave_the_text(spark):
    page = '{}<div class="no-comments"><p>A story</div><div class="wide comments">nice!</div>'
    around = ['<body class="has-sidebar">', '<body class="sidebar">', '<html id="menu"><body>', '<main class="widget">', '<body><article class="post no-comments ad">']
    rows = [(i, f"http://{i}.example/", page.format(a)) for i, a in enumerate(around)]
    found = templates.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert [r.text for r in found] == ["A story"] * len(around)


def test_inline_elements_headers_and_teasers():
    pages = {
        "<p>Seen on <time>Monday</time>, by <label>Ann</label><img src=x>.": "Seen on Monday, by Ann.",
        '<article><div class="header"><h1>Title</h1></div><p>Story</article>': "Title Story",
        '<div class="header"><h1>Shop</h1></div><p>Story': "Story",
        "<div><p>" + "A long story. " * 9 + "</div><article>teaser</article>": ("A long story. " * 9) + "teaser",
        "<article>" + "A long story. " * 9 + "</article><div>offer</div>": ("A long story. " * 9).strip(),
    }
    assert {page: templates.main_text(page, {}) for page in pages} == pages


def test_unclosed_elements_take_linear_time():
    began = time.process_time()
    assert templates.main_text("<div>word " * 5000, {}) == " ".join(["word"] * 5000)
    assert time.process_time() - began < 1


def test_copies_of_an_article_are_no_template(spark):
    page = '<body><div class="top">Our shop</div><div class="{0}a"><div class="{0}b"><p>{1}</div></div></body>'
    rows = [(i, f"http://shop.example/{i}", page.format("", f"Story {i}")) for i in range(8)]
    rows += [(i, f"http://shop.example/{i}", page.format("guest-", "A guest's story")) for i in range(8, 13)]
    found = {r.page_id: r.text for r in templates.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {i: f"Story {i}" if i < 8 else "A guest's story" for i in range(13)}


def test_revisits_take_the_latest_earlier_response(spark):
    schema = "record_id string, url string, captured_at timestamp, kind string, headers map<string,string>, payload string"
    rows = [
        ("a", "http://S.example:80/p#x", 1, "response", {"ETag": "1", "Content-Length": "3", "Age": "0"}, "old"),
        ("b", "http://s.example/p", 2, "revisit", {"etag": 'W/1', "Age": "7", "Content-Length": "0"}, None),
        ("c", "http://s.example/p", 3, "response", {"ETag": "2"}, "new"),
        ("d", "http://s.example/p", 4, "revisit", {"etag": "1"}, None),
        ("e", "http://s.example/p", 5, "revisit", None, None),
        ("f", "http://s.example/q", 6, "revisit", {"etag": "1"}, None),
        ("g", None, 7, "revisit", {}, None),
        ("h", "http://s.example/r", 8, "response", {"Set-Cookie": "x", "set-cookie": "y", "Etag": "3", "ETag": "3"}, "cookies"),
        ("i", "http://s.example/r", 9, "revisit", {"etag": "3", "Via": None}, None),
    ]
    table = spark.createDataFrame([(*r[:2], None, *r[3:]) for r in rows], schema).drop("captured_at")
    times = spark.createDataFrame([(r[0], r[2]) for r in rows], "record_id string, s bigint").selectExpr("record_id", "timestamp_seconds(s) captured_at")
    found = {r.record_id: r for r in revisits.resolve_revisits(table.join(times, "record_id")).collect()}
    assert {k: (r.outcome, r.payload) for k, r in found.items()} == {
        "a": ("full", "old"), "b": ("resolved", "old"), "c": ("full", "new"), "d": ("changed", None),
        "e": ("unchecked", "new"), "f": ("missing", None), "g": ("missing", None),
        "h": ("full", "cookies"), "i": ("resolved", "cookies"),
    }
    assert sorted(found["h"].headers["set-cookie"].split(", ")) == ["x", "y"]
    assert revisits.resolve_revisits(table.join(times, "record_id").limit(0)).count() == 0
    assert found["b"].headers == {"etag": "W/1", "age": "7", "content-length": "3"}


def test_conversations_follow_quotes(spark):
    rows = [
        ("m1", "Shall we meet?", 1),
        ("m2", "Yes, at noon.\n\nAnn wrote:\n> Shall  we meet?", 2),
        ("m3", "Fine.\n> Yes, at noon.\n> > Shall we meet?", 3),
        ("m4", "Another matter", 4),
        ("m5", "> nobody said this\nOdd", 5),
        ("m6", None, None),
    ]
    found = {r.message_id: r for r in quotes.conversations(spark.createDataFrame(rows, "message_id string, text string, sent int")).collect()}
    assert {k: (r.parent_id, r.conversation_id, r.depth) for k, r in found.items()} == {
        "m1": (None, "m1", 0), "m2": ("m1", "m1", 1), "m3": ("m2", "m1", 2), "m4": (None, "m4", 0), "m5": (None, "m5", 0), "m6": (None, "m6", 0),
    }
    assert found["m2"].text == "Yes, at noon." and found["m3"].position == 3


def test_a_missing_message_is_skipped(spark):
    rows = [
        ("a", "Who has the key?", 1),
        ("c", "Thanks!\n> I left it at the desk.\n> > Who has the key?", 2),
        ("d", "Same here.\n>>> Who has the key?", 3),
        ("e", "Found.\n> Thanks!\n>> I left it at the desk.\n>>> Who has the key?", 4),
        ("f", "Deep\n" + "> " * 50_000 + "end\n> >", 5),
    ]
    found = quotes.conversations(spark.createDataFrame(rows, "message_id string, text string, sent int")).collect()
    assert {r.message_id: (r.parent_id, r.conversation_id) for r in found} == {"a": (None, "a"), "c": ("a", "a"), "d": ("a", "a"), "e": ("c", "a"), "f": (None, "f")}


def test_threads_with_the_same_opening_stay_apart(spark):
    rows = [
        ("a1", "Any news?", 1), ("a2", "None yet.\n> Any news?", 2),
        ("b1", "Any news?", 3), ("b2", "Plenty!\n> Any news?", 4), ("b3", "Good.\n> Plenty!\n> > Any news?", 5),
        ("c1", "Echo\n> Echo", 6), ("c1", "Echo\n> Echo", 6),
        ("d1", "Right.\n" + "On a long day " * 40 + "Ann wrote:\n> Good.", 7),
    ]
    messages = spark.createDataFrame(rows, "message_id string, text string, sent int")
    found = quotes.conversations(messages).collect()
    assert len(found) == len(rows)
    parent = {r.message_id: r.parent_id for r in found if r.message_id != "c1"}
    assert parent == {"a1": None, "a2": "a1", "b1": None, "b2": "b1", "b3": "b2", "d1": "b3"}
    assert {r.message_id: r.text for r in found}["d1"] == "Right."
    assert quotes.conversations(messages.limit(0)).count() == 0
