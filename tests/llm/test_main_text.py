"""Articles in made-up pages, with what surrounds them."""

import time

import pytest

from labelscope.llm.main_text import main_text, with_main_text

PARAGRAPHS = ["First, a paragraph with some words, and commas.", "A second one that says a little more than that.", "Short."]


def test_article_without_its_surroundings():
    body = "<h1>Title &amp; more</h1>" + "".join(f"<p>{p}" for p in PARAGRAPHS) + "<ul><li>one<li>two</ul>"
    want = "\n".join(["Title & more", *PARAGRAPHS, "one", "two"])
    around = ("<html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>"
              "<div class='cookie-notice'>We use cookies, sorry.</div>{}<aside>More, more, more.</aside>"
              "<form><label>Mail</label><input></form><script>var x='<p>no</p>'</script><footer>&copy; us</footer></body></html>")
    assert main_text(around.format(f"<article>{body}<div id=comments><p>Nice, very nice, thanks.</p></div></article>")) == want
    assert main_text(around.format(f"<div class=story>{body}</div>")) == want
    assert main_text(around.format(f"<main><div><section>{body}</section></div></main>")) == want


def test_white_space_references_and_odd_pages(spark):
    assert main_text("<article><p>a&nbsp;&lt;b&gt;\n\t c<br>d <b>e</b>f</p></article>") == "a <b> c d ef"
    assert [main_text(h) for h in (None, "", "<", "<p>", "<nav>x</nav>", "<script>x")] == ["", "", "<", "", "", ""]
    assert main_text("just text") == "just text"
    assert main_text("<div>" * 3_000 + "deep, deep text") == "deep, deep text"
    rows = [(1, None, "old"), (1, "<p>x y</p>", "old")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert [r.text for r in with_main_text(pages).collect()] == ["", "x y"]


def test_dropped_elements_without_an_end_tag():
    text = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    want = "\n".join(PARAGRAPHS)
    assert main_text(f"<article><p hidden>Note{text}</article>") == want
    assert main_text(f"<article><div><nav><a href=/>Home</a></div>{text}</article>") == want
    assert main_text(f"<article><p>Seen <span hidden>Note{text}</article>") == "Seen\n" + want
    assert main_text("<article><ul><li hidden>Note<li>one<li>two</ul></article>") == "one\ntwo"
    assert main_text("<article><p>a<span hidden>x<span>y</span>z</span>b</article>") == "ab"
    assert main_text("<article><p>a<button><div>x</button>b</article>") == "ab"


def test_forms_around_and_beside_an_article():
    text = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    want = "\n".join(PARAGRAPHS)
    sign_up = "<form action=/join><p>Join us, today.</p><label>Mail</label><input name=mail><button>Go</button></form>"
    assert main_text(f"<body><form method=post id=page><nav>Menu</nav><div>{text}</div><label>Find</label><input></form></body>") == want
    assert main_text(f"<body><form><article>{text}<select><option>one</select></article></form><footer>us</footer></body>") == want
    assert main_text(f"<body><article>{text}{sign_up}</article></body>") == want
    assert main_text(f"<body><div>{text}</div>{sign_up}</body>") == want


@pytest.mark.parametrize("piece", ["<div></p>", "</p>", "<span hidden><span><p></p>", "<div><header></header>", "<li><li hidden>x",
                                   "<div><a>x</a></span>", "<form>", "<b hidden></i>"])
def test_time_of_pages_with_unmatched_tags(piece):
    started = time.process_time()
    main_text(f"<article><p>One, two</p>{piece * 50_000}")
    assert time.process_time() - started < 3


def test_a_hundred_thousand_unmatched_end_tags_take_under_a_second():
    started = time.process_time()
    assert main_text("<div>" * 1_000 + "</p>" * 100_000 + "text, at last") == "text, at last"
    assert time.process_time() - started < 1


def test_no_pages_and_repeated_pages(spark):
    rows = [(1, "<p>x y</p>")] * 2
    pages = spark.createDataFrame(rows, "page_id long, html string")
    assert with_main_text(pages.where("false")).collect() == []
    assert [tuple(r) for r in with_main_text(pages).collect()] == [(*row, "x y") for row in rows]


def test_names_alone_remove_no_content():
    text = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    want = "\n".join(PARAGRAPHS)
    advert = "<div class=ad><p>Buy, now.</p></div>"
    for name in ("content has-sidebar", "sidebar", "layout-sidebar-right", "content no-sidebar"):
        assert main_text(f"<body><div class='{name}'>{text}{advert}</div><footer>us</footer></body>") == want
    assert main_text(f"<article>{text}<section id=related-work><h2 id=social-impact>More</h2><p>See them.</p></section>"
                     f"{advert}</article>") == want + "\nMore\nSee them."
    assert main_text("<article><p class=notice>Note<p>Article text, and more of it, and more</p><p>End</p></article>") == (
        "Article text, and more of it, and more\nEnd")
    assert main_text("<article><p>One <span class=notice>whole</span> line</p></article>") == "One whole line"
    thread = "<p>I agree, I really do, and so on.</p>" * 12
    assert main_text(f"<article>{text}<div id=comments>{thread}</div></article>") == want


def test_text_in_two_articles():
    first, second = "".join(f"<p>{p}</p>" for p in PARAGRAPHS), "<p>The rest, which is shorter, follows here.</p>"
    page = f"<main><article>{first}</article><article>{second}</article><article><a href=/>Another one</a></article></main>"
    assert main_text(page) == "\n".join([*PARAGRAPHS, "The rest, which is shorter, follows here."])
