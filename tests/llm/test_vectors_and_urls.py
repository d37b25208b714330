"""Vector links against brute force, and URL rules and lists on made-up addresses."""

import numpy as np

from aerostar.llm import near_vectors as nv
from aerostar.llm.url_filter import judge


def test_links_and_classes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nv, "BLOCK_ROWS", 50)  # so that the crowded cells are cut into blocks
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 64))
    vectors = np.concatenate([base[i % 40][None] + rng.normal(size=(1, 64)) * 0.08 for i in range(160)] + [base[:1] + rng.normal(size=(200, 64)) * 0.08, base[:1].repeat(20, 0)])
    vectors, labels = vectors.astype(np.float32), [int(i % 7 == 0) for i in range(len(vectors))]
    rows = [(i, v.tolist(), y) for i, (v, y) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None)]
    found = {r[0]: (r[1], r[2]) for r in nv.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(found) == len(rows)
    assert all(found[i] == (0, i) for i in [*range(1000, 1000 + len(odd)), 2000])
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    root = np.arange(len(unit))
    for _ in range(len(unit)):
        root = np.where(near, root, len(unit)).min(1)
    missed = near.sum() - len(unit) - sum(found[i][0] for i in range(len(unit)))
    assert 0 <= missed <= 0.001 * near.sum()
    assert [found[i][1] for i in range(len(unit))] == root.tolist()


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(1).normal(size=(200, 8)) * 2
    first, _ = nv.nearest(x)
    steps = np.array([p for p in np.stack(np.meshgrid(*[[-1, 0, 1]] * 8), -1).reshape(-1, 8) if p.sum() % 2 == 0 and np.abs(p).sum() <= 2])
    other = np.concatenate([steps, (np.stack(np.meshgrid(*[[-0.5, 0.5]] * 8), -1).reshape(-1, 8))])
    other = other[other.sum(1) % 2 == 0]
    for point, place in zip(x, first):
        assert ((place + other - point) ** 2).sum(1).min() >= ((place - point) ** 2).sum() - 1e-9


def test_url_verdicts(spark):
    urls = [None, "", "no address", "http://A.Example.ORG/es/1?x", "https://example.org/en/12#a", "http://example.org/en/2", "http://sub.shop.com/fr/",
            "http://shop.com", "ftp://É.com/de/x://y", "http://bad.net/x?q", "http://bad.net/y", "http://good.net/x", "http://badexample.org"] + [
            f"http://host{i}.net/{i}" for i in range(500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = [("bad.net", "/x"), ("", "nothing")] + [(f"host{i}.net", f"/{i}") for i in range(0, 500, 3)]
    found = {r[0]: tuple(r)[1:] for r in judge(pages, spark.createDataFrame(listed, "host string, path string"), ["org/", "com/fr/"],
                                               ["example.org/es/", "example.org/en/1", "com/de/"]).collect()}
    assert found[0] == found[1] == found[2] == ("", "", None, "allow")
    assert found[3] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[4][2:] == ("example.org/en/1", "block") and found[5][2:] == ("org/", "allow") and found[6][2:] == ("com/fr/", "allow")
    assert found[7] == ("shop.com", "", None, "allow") and found[8] == ("É.com", "/de/x://y", "com/de/", "block")
    assert [found[i][3] for i in (9, 10, 11)] == ["block", "allow", "allow"] and found[12][2] is None
    assert all(found[13 + i][3] == ("block" if i % 3 == 0 else "allow") for i in range(500))
    assert judge(pages.limit(0), spark.createDataFrame([], "host string, path string"), [], []).count() == 0
