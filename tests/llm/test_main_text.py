import resource

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm.main_text import TRAINING_PAGES, block_vectors, fit_labeller, label_blocks, main_text
from ledgerlens.llm.page_blocks import made_up_pages, page_blocks

# Pages made up for the test.
ARTICLE = (
    "<nav><ul><li><a href='/'>Home</a></li><li>Topics</li></ul></nav><div class='cookie-notice'>We use cookies</div>"
    "<article><h1>A &amp; B</h1><p><b>Fat\n  start<br>goes on<p>Second &lt;p&gt; of the text.</p><script>var x='<p>no</p>'</script></article>"
    "<section class='comments'><p>Bob says: agreed with all of it</p></section><form><input value='x'>Subscribe</form><footer>&copy; 2024</footer>"
)


@pytest.fixture(scope="module")
def model():
    return fit_labeller(made_up_pages(TRAINING_PAGES))


def test_held_out_accuracy(model):
    right = total = 0
    for html, kept in made_up_pages(200, seed=77):
        blocks = page_blocks(html)
        assert len(blocks) == len(kept)
        right += ((label_blocks(model, [block_vectors(blocks)])[0] >= 0.5) == np.array(kept)).sum()
        total += len(kept)
    assert right / total > 0.98


def test_pages(spark, model):
    pages = [ARTICLE, None, "", "<br>", "<article><p>" + "word " * 50_000, "<p", ARTICLE]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = {r.page_id: r.text for r in df.select("page_id", main_text(model)("html").alias("text")).collect()}
    assert got[0] == got[6] == "A & B\nFat start goes on\nSecond <p> of the text."
    assert got[1] == got[2] == got[3] == ""
    assert got[4] == " ".join(["word"] * 50_000)
    assert df.limit(0).select(main_text(model)("html")).count() == 0


def test_long_pages_take_bounded_memory(spark, model):
    extract = main_text(model).func
    short = [f"<article><p>{'word ' * 30}</p></article>"] * 31
    pages = ["<article>" + "<p>some text of it</p>" * 50_000, "<ul>" + "<li>one of many" * 50_000, "<div>deep" * 20_000]
    for page in pages:
        before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
        texts = extract(pa.array([*short, page])).to_pylist()
        assert texts[0] == " ".join(["word"] * 30)
        assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 400_000  # kilobytes


def test_unclosed_tags_end_as_in_browsers():
    depth = lambda html: [path.counts.sum() for path, _, _ in page_blocks(html)]
    assert depth("<ul><li>a<li>b<ul><li>c<li>d</ul><li>e</ul>") == [2, 2, 4, 4, 2]
    assert depth("<table><tr><td>a<td>b<tr><th>c</table><dl><dt>d<dd>e</dl>") == [3, 3, 3, 2, 2]
