import random
import time

from rarecast.llm.page_text import Model, Page, extract_main_text, train

SENTENCES = ["The council met on Monday, and talked about the new bridge for hours.", "Nobody knew at first why the river had risen so quickly.",
             "A second report, due in spring, will look at the costs &amp; the traffic.", "Most people in the village were glad about the decision."]


def page(rng, plain=False):
    """An invented page and its main text."""
    blocks = [" ".join(rng.choice(SENTENCES) for _ in range(rng.randint(2, 5))) for _ in range(rng.randint(2, 6))]
    title = "What the <b>river</b>\n  brought"
    article = f"<h1>{title}</h1>" + "".join(f"<p>{b}</p>" if rng.random() < 0.7 else f"<p>{b}" for b in blocks)
    article = f"<div class='story'>{article}</div>" if plain else f"<article>{article}<form><p>Your mail?</p></form></article>"
    nav = "".join(f"<li><a href='/{i}'>Part {i}</a>" for i in range(6))
    html = (f"<html><head><title>x</title><script>if (a < b) '<p>no</p>'</script></head><body><div id=top-menu><ul>{nav}</ul></div>"
            f"<div class=\"cookie-notice\">{SENTENCES[0]}</div>{article}<!-- <p>gone</p> --><div class=comments><p>{SENTENCES[1]}</p></div>"
            f"<div class='sidebar'><p>{SENTENCES[3]}</p></div><footer>&copy; {SENTENCES[2]}</footer></body></html>")
    return html, "\n\n".join(["What the river brought", *(b.replace("&amp;", "&") for b in blocks)])


def test_held_out_pages(spark):
    rng = random.Random(6)
    labelled = spark.createDataFrame([(page(rng)[0],) for _ in range(60)], "html string")
    model = train(labelled)
    held_out = [page(rng, plain=i % 2 == 1) for i in range(60)]
    assert sum(model.extract(html) == text for html, text in held_out) >= 57


def test_marginals_match_enumeration():
    model, parents = Model({}), [-1, 0, 1, 1, 0]
    features = [["names=-"], ["names=content"], ["size=4"], ["links=2"], ["names=boilerplate"]]
    sums, total = [0.0] * 5, 0.0
    for code in range(32):
        y = [code >> i & 1 for i in range(5)]
        p = model.edges[0][0][y[0]]
        for i in range(5):
            p *= model.shows.get(features[i][0], (1, 1))[y[i]]
            if i:
                p *= model.edges[features[parents[i]] == ["names=boilerplate"]][y[parents[i]]][y[i]]
        total += p
        sums = [s + p * label for s, label in zip(sums, y)]
    assert all(abs(a - s / total) < 1e-9 for a, s in zip(model.marginals(parents, features), sums))


def test_odd_pages(spark):
    odd = [None, "", "<", "<a \"", "<p>" * 3000, "</p></div>", "a" * 200_000, "<div>" * 500 + "x", "<script>never closed"]
    pages = spark.createDataFrame([(h, 1) for h in odd], "html string, n int")
    rows = extract_main_text(pages).collect()
    assert len(rows) == len(odd) and all(r["text"] is not None for r in rows)
    assert extract_main_text(pages.limit(0)).collect() == []
    assert [text for _, text, _ in Page("<p>a<i>b</i>&nbsp;c<br>d<p>e</div>f").blocks] == ["ab c d", "e", "f"]


def test_unclosed_skipped_elements_end_with_their_parent():
    def texts(html):
        return [text for _, text, _ in Page(html).blocks]

    for head in ("<head><title>T</title>", "<head><title>T</title></head>", "<head><title>T</head>", "<head><noscript><link>", "<title>T</title>",
                 "<head><script>'</head><p>no</p>'</script>"):
        assert texts(f"<html>{head}<body><article><p>a</p></article>") == ["a"]
    assert texts("<head><title>T</title><p>a</p>") == ["a"]
    for icon in ("<svg class=x />", "<svg><path d=''/><style/><title>no</title></svg>", "<svg><g/><svg/>no</svg>", "<svg><desc><p>no</p></desc></svg>",
                 "<span><svg><path></span>", "<button>no<svg/>no</button>", "<template><template>no</template>no</template>"):
        assert texts(f"<div><p>a{icon}b</p><p>c</p></div>") == ["ab", "c"], icon
    assert texts("<p>a<svg><path><p>b") == ["a", "b"]
    for tag in ("button", "select", "svg", "object", "canvas", "noscript", "template"):
        assert texts(f"<div><p>a<{tag}>no</p><p>b</p></div>") == ["a", "b"], tag
    assert texts("<p>a<button>no<button>no</button>b</p>") == ["ab"]
    for tag in ("script", "style", "textarea", "iframe"):
        assert texts(f"<div>a<{tag}><p>no</p></div><p>no</p>") == ["a"]


def test_open_tags_and_comments_at_the_end():
    def seconds(n):
        begin = time.perf_counter()
        Page("<p>a</p>" + '<a "' * n)
        return time.perf_counter() - begin

    assert seconds(80_000) < 10 * seconds(20_000) + 0.5
    for html in ("<p>a</p>b<!-- c", "<p>a</p>b<!-- <i>c</i> d", "<p>a</p>b<!-- <i>c</i> d<!-- e"):
        assert [text for _, text, _ in Page(html).blocks] == ["a", "b"], html
    assert [text for _, text, _ in Page("<p>a</p>1 < 2").blocks] == ["a", "1 < 2"]
