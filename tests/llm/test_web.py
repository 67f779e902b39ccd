from pyspark.sql import functions as F

from footfall.llm import archive_audit, main_text

#: An invented page.
PAGE = """<!doctype html><html><head><title>Title</title><style>p {}</style></head><body class="with-sidebar">
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">Menu entry</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div>
<article><h1>Rivers &amp; mills</h1><p>The river bends   slowly past the <b>old</b> mills,
and grey herons wait for fish under the bridge.</p><div class="advert">Buy now!</div>
<p>Short.</p><script>var x = "<p>no</p>";</script><p>In winter the water freezes near the bank &#8212; then all is quiet.</p></article>
<div id="comments"><p>First comment, which is fairly long as comments go, I would say.</p></div>
<aside>Related</aside><form><label>Mail</label><input></form><footer>Imprint</footer></body></html>"""
TEXT = ("Rivers & mills\nThe river bends slowly past the old mills, and grey herons wait for fish under the bridge.\nShort.\n"
        "In winter the water freezes near the bank — then all is quiet.")


def test_main_text(spark):
    pages = [PAGE, None, "", "<p>", "just text", "<nav>menu</nav>", "<p>unclosed <b>text", "</div></p><![weird", "<p>a<br>b</p>" * 3]
    found = spark.createDataFrame([(i, x) for i, x in enumerate(pages)], "i int, html string").select("i", main_text.extracted(F.col("html")).alias("t"))
    texts = [r["t"] for r in found.orderBy("i").collect()]
    assert texts[0] == TEXT
    assert texts[1:4] == ["", "", ""]
    assert texts[4] == "just text"
    assert texts[5] == ""
    assert texts[6] == "unclosed text"
    assert texts[8] == "a b\na b\na b"


def test_articles_keep_short_cells_and_blocks():
    # Made-up pages: twelve short cells or blocks between long paragraphs.
    long, short = "word " * 80, [f"cell {i:03}" for i in range(12)]
    expected = "\n".join([long.strip(), *short, long.strip()])
    table = "<table><tr>" + "".join(f"<td>{x}</td>" for x in short) + "</tr></table>"
    for inner in (table, *("".join(f"<{tag}>{x}</{tag}>" for x in short) for tag in ("div", "section"))):
        for outer in ("article", "main"):
            assert main_text.main_text(f"<body><{outer}><p>{long}</p>{inner}<p>{long}</p></{outer}></body>") == expected
    assert main_text.main_text(f"<body><div><p>{long}</p>{table}<p>{long}</p></div></body>") == expected


def test_parts_of_an_article_stay_whatever_their_names():
    # Made-up pages, with ids as many site generators make them from headings.
    long = "word " * 80
    parts = ['<h2 id="cookie-recipes">{}</h2>', '<h2 id="social-history">{}</h2>', '<h3 class="comments">{}</h3>', '<p id="notice-period">{}</p>',
             '<section id="share-prices">{}</section>', '<section id="advertising"><p>{}</p></section>', '<div class="cookie-recipes">{}</div>']
    for part in parts:
        assert main_text.main_text(f"<body><article><p>{long}</p>{part.format('A part')}<p>{long}</p></article></body>") == f"{long.strip()}\nA part\n{long.strip()}"


def test_what_surrounds_an_article_is_told_by_whole_names():
    long = "word " * 80
    for name in ("ad", "ad-slot", "cookie_notice2", "x comment-list", "discussion", "SiteBanner banner"):
        page = f'<body><div><p>{long}</p></div><div class="{name}"><p>Other {long}</p></div></body>'
        assert main_text.main_text(page) == long.strip(), name


def test_an_unclosed_paragraph_ends_where_a_block_starts():
    long = "word " * 80
    assert main_text.main_text(f'<body><p class="advert">Buy now<div><p>{long}</p></div></body>') == long.strip()


def test_menus_in_layout_tables_are_left_out():
    menu = "".join(f'<li><a href="/{i}">Entry {i}</a></li>' for i in range(9))
    text = "word " * 80
    assert main_text.main_text(f"<body><table><tr><td>{menu}</td><td><p>{text}</p><p>{text}</p></td></tr></table></body>") == f"{text.strip()}\n{text.strip()}"


def records(spark, n):
    pages = [(i, f"http://example.com/{i}", "x" * (i * 37 % 900)) for i in range(n)] + [(None, None, None), (None, "u", "h")]
    return archive_audit.response_records(spark.createDataFrame(pages, "page_id long, url string, html string"), 40)


def test_audit_finds_exactly_the_damaged_records(spark):
    original = records(spark, 130)
    rows = [tuple(r) for r in original.orderBy("file", "offset").collect()]
    changed, missing, added = rows[20], rows[77], (0, 10**7, bytearray(b"new"))
    copy = [(f, o, bytearray(b"!") + r[1:]) if (f, o) == changed[:2] else (f, o, r) for f, o, r in rows if (f, o) != missing[:2]] + [added]
    replica = spark.createDataFrame(copy, original.schema)
    found = archive_audit.damaged(original, replica, range_bytes=1000, fanout=4)
    assert sorted(map(tuple, found.collect())) == sorted([(*changed[:2], "changed"), (*missing[:2], "missing"), (*added[:2], "added")])


def test_records_behind_a_damaged_one_are_intact(spark):
    """The replica's records follow each other anew after one was cut short, one lost, one repeated and one put in."""
    original = records(spark, 120)
    rows = sorted(tuple(r) for r in original.where("file >= 0").collect())
    copy, at = [], {}
    for i, (file, _, record) in enumerate(rows):
        kept = {10: [record[:-5]], 50: [], 60: [record, record], 90: [b"new", record]}.get(i, [record])
        for found in kept:
            copy.append((file, at.get(file, 0), bytearray(found)))
            at[file] = at.get(file, 0) + len(found)
    found = archive_audit.damaged(original.where("file >= 0"), spark.createDataFrame(copy, original.schema), range_bytes=1000, fanout=4)
    states = {tuple(r)[:2]: r["state"] for r in found.collect()}
    assert [states.pop(rows[i][:2]) for i in (10, 50)] == ["changed", "missing"]
    assert sorted(states.values()) == ["added", "added"]


def test_equal_and_empty_copies_have_no_damage(spark):
    original = records(spark, 50)
    assert archive_audit.damaged(original, original).count() == 0
    assert archive_audit.damaged(original.limit(0), original.limit(0)).count() == 0
    assert archive_audit.damaged(original, original.limit(0)).where("state = 'missing'").count() == original.count()


def test_records_follow_each_other_without_gaps(spark):
    for _, group in records(spark, 90).toPandas().sort_values("offset").groupby("file"):
        ends = (group["offset"] + group["record"].str.len()).tolist()
        assert group["offset"].tolist() == [0, *ends[:-1]]
