import random

import numpy as np
import pytest

from ledgerlake.llm.block_labeller import BlockLabeller
from ledgerlake.llm.html_text import block_vectors, composed_page, fit_labeller, main_text_job, text_blocks, with_main_text
from tests.oracle import data_root


@pytest.fixture(scope="module")
def labeller():
    return fit_labeller()


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = BlockLabeller(3, hidden=4)
    model.params = {k: v.astype(np.float64) for k, v in model.params.items()}
    pages = [rng.normal(size=(n, 3)) for n in (4, 2)]
    labels = [np.array([1.0, 0, 1, 1]), np.array([0.0, 1])]
    _, grads = model.gradients(pages, labels)
    for name, values in model.params.items():
        for at in [tuple(rng.integers(0, n) for n in values.shape) for _ in range(3)]:
            before, losses = values[at], []
            for step in (1e-3, -1e-3):
                values[at] = before + step
                losses.append(model.gradients(pages, labels)[0])
            values[at] = before
            assert grads[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, abs=2e-3)


def test_blocks_decode_and_join():
    page = "<title>no</title><p>a &amp;\n <b>b</b>c<br>d<p>e<script>x('</p>')</script> f</div><!-- g --><li>&lt;h&gt;"
    assert [b[0] for b in text_blocks(page)] == ["a & bc d", "e f", "<h>"]


def test_unseen_layouts(labeller):
    rng = random.Random(1234)
    wrong = total = 0
    for page, known in (composed_page(rng) for _ in range(200)):
        found = labeller.predict([_vectors(page)])[0] >= 0.5
        wrong, total = wrong + int((found != np.array(known)).sum()), total + len(known)
    assert wrong / total < 0.02


def _vectors(page):
    return block_vectors(text_blocks(page))


def test_pages(spark, labeller):
    page = ("<body><nav><ul><li><a href=x>Home</a></ul></nav><article><h1>Title here.</h1><p>First part &eacute;t&eacute;.</p>"
            "<p>Second  part of it.</p></article><footer>&copy; site</footer></body>")
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "y"), (3, "", None)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in with_main_text(pages, labeller).collect()}
    assert found == {1: "Title here. First part été. Second part of it.", 2: "", 3: ""}
    assert main_text_job(spark, data_root("sf0.001")).where("n_chars > 0").count() > 0


def test_formulas_and_drawings_stay_in_their_line():
    page = "<p>Energy <math><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></math> holds, " \
           "see <svg><g><text>figure</text></g></svg> <object data='x'>one</object>.</p>"
    assert [b[0] for b in text_blocks(page)] == ["Energy E=mc2 holds, see figure one."]
