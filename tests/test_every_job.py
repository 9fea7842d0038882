"""Tests for the CLI and for invariants shared by all jobs."""

import pytest

from stallsight.cli import discover_jobs, main
from stallsight.sources.sinks import read_output
from tests.picture_files import make_noise_image, png
from tests.support import timestamp_at, load, records, vector, write_tables


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory, tiny_dir) -> str:
    models = {
        name: load(tiny_dir, name) for name in ("model_weights", "backbone_weights")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **models)


@pytest.fixture(scope="module")
def one_listing_dir(spark, tmp_path_factory, tiny_dir) -> str:
    return write_tables(
        tmp_path_factory.mktemp("one"),
        products=[(0, "p", "sofa", "Home", "sofa", "1", "town")],
        product_images=[(i, image_id, "p") for i, image_id in enumerate("abc")],
        image_files=[("a.jpg", timestamp_at(0), png(make_noise_image(1, 1)))],
        image_embeddings=[(i, image_id, vector()) for i, image_id in enumerate("abc")],
        model_weights=load(tiny_dir, "model_weights"),
        search_requests=[
            (1, timestamp_at(0), 1, "text_search", "sofa", None, None),
            (2, timestamp_at(999), 1, "vector_search", None, None, vector()),
        ],
        search_impressions=[(1, 1, "p", False), (2, 1, "p", None)],
        interactions=[(1, timestamp_at(0), timestamp_at(0), 1, "p", "save")],
    )


def test_cli_options_are_passed_to_the_job(spark, tiny_dir, out, capsys):
    main(["knn_first_image", tiny_dir, "--k", "2", "--result", f"{out}/nearest"])
    assert read_output(spark, f"{out}/nearest").count() == 2
    main(
        [
            "user_recent_products_stream",
            tiny_dir,
            "--out-dir",
            out,
            "--files-per-batch",
            "1",
        ]
    )
    assert "recent_products" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
