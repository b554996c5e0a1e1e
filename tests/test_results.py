"""Test every job with an exact result against its reference SQL or brute-force implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from docmirror import catalog
from docmirror.sources.collection import DOCUMENTS
from docmirror.sources.store import Store
from tests.support import brute_force
from tests.support.odd_shop import make_edge_case_shop
from tests.support.tables import (
    assert_same_rows,
    frame,
    load_tables,
    rows_of,
    run_sql,
    write_tables,
)

EXACT_JOBS = [
    name
    for name, job in catalog.jobs().items()
    if catalog.read_result_sql(job) or hasattr(brute_force, name)
]


def save_collection(session, path, documents):
    """Write documents to a store as a multi-partition collection and return its path."""
    with Store(session, str(path)).transaction() as tx:
        tx.overwrite(DOCUMENTS, frame(session, "customer_docs", documents), key="_id")
    return str(path)


@pytest.fixture(scope="module")
def settings(spark, strained, sample_dir, odd_dir, empty_dir, tmp_path_factory):
    """Map each setting to its session, input directory and optional collection override."""
    tables = make_edge_case_shop(seed=2)
    edge_case_dir = write_tables(tmp_path_factory.mktemp("odd"), tables)
    collection_path = save_collection(
        strained, tmp_path_factory.mktemp("copy"), tables["customer_docs"]
    )
    return {
        "sample": (spark, sample_dir, None),
        "odd": (spark, odd_dir, None),
        "empty": (spark, empty_dir, None),
        "strained": (strained, edge_case_dir, collection_path),
    }


@pytest.fixture(scope="module")
def reports(request, settings):
    """Yield result futures for the selected cases, run concurrently as small jobs leave cores idle."""

    def run_job(name, setting):
        job, (session, data_dir, collection) = catalog.jobs()[name], settings[setting]
        takes_collection = any(
            option.name == "collection" for option in catalog.get_job_options(job)
        )
        options = {"collection": collection} if takes_collection else {}
        return rows_of(job(session, data_dir, **options))

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (item.callspec.params for item in selected_items)
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["setting"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", ["sample", "odd", "empty", "strained"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_result(settings, reports, name, setting):
    _, data_dir, _ = settings[setting]
    if sql := catalog.read_result_sql(catalog.jobs()[name]):
        expected = run_sql(sql, data_dir)
    else:
        expected = getattr(brute_force, name)(load_tables(data_dir))
    assert_same_rows(reports[name, setting].result(), expected)
