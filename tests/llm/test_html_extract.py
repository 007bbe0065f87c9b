import numpy as np

from loanlens.llm import html_extract, html_layout

SCHEMA = "page_id long, url string, html string, text string"

#: A made-up page.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
<header class="site-header"><a href="/">The Daily</a></header><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
<div class="cookie-notice">We use cookies to improve the site. <button>Accept</button></div><!-- <p>no</p> -->
<article><h1>A &amp; B</h1><p>The first <b>bold
 paragraph&nbsp;runs on.<br><p>Second&#33; 1 < 2 paragraph of the story.</p><div class="ads">Buy now, free shipping</div>
<p>Third and last paragraph of the story.</p></article>
<section class="comments"><p>Great story, thanks!</p></section><form><input name=q>Search</form>
<aside>Popular stories</aside><footer>&copy; The Daily</footer>"""


def test_article_only(spark):
    rows = [(1, "u", PAGE, "clash"), (2, None, None, None), (3, "u", "", None), (1, "u", PAGE, "clash"), (None, "u", "<p", None)]
    got = html_extract.main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    want = "A & B\n\nThe first bold paragraph runs on.\n\nSecond! 1 < 2 paragraph of the story.\n\nThird and last paragraph of the story."
    assert [r.text for r in got if r.page_id == 1] == [want, want]
    assert {r.text for r in got if r.page_id in (2, 3)} == {""}
    assert len(got) == 5


def test_empty_table(spark):
    assert html_extract.main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_accuracy_on_pages_not_learned_from():
    pages = [(html_layout.blocks(p), np.array(labels)) for p, labels in html_layout.training_pages(300, seed=77)]
    assert all(len(b) == len(labels) for b, labels in pages)
    found = html_extract.trained().label([html_extract.vectors(b) for b, _ in pages])
    right = np.concatenate([f == labels for f, (_, labels) in zip(found, pages)])
    assert right.mean() > 0.99


def test_gradients_equal_finite_differences(monkeypatch):
    rng = np.random.default_rng(0)
    model = html_extract.Labeller()
    model.out[:] = rng.normal(size=model.out.shape)
    x, real = html_extract.padded([rng.normal(size=(n, html_extract._WIDTH)).astype(np.float32) for n in (4, 2)])
    wanted = rng.integers(0, 2, real.shape[:2]).astype(np.float32)

    def loss():
        rates = model.forward(x, real).astype(float)
        each = -(wanted * np.log(rates) + (1 - wanted) * np.log(1 - rates))
        return each[real[..., 0]].mean()

    for weights, slope in zip(model.weights(), model.gradients(x, real, wanted)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept, step = weights[at], 1e-2
        weights[at] = kept + step
        up = loss()
        weights[at] = kept - step
        assert abs((up - loss()) / (2 * step) - slope[at]) < 2e-3 + 0.03 * abs(slope[at])
        weights[at] = kept


def test_broken_and_deep_markup_takes_linear_time():
    for page in ("<div>" * 100_000 + "x", "<!--" * 50_000, "<a " * 50_000, "</p>" * 100_000, "<script>" * 20_000, "<p>a" * 30_000):
        html_layout.blocks(page)
