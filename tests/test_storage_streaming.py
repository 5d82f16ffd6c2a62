import json
import os

from shopledger.operators import cleaning, customers
from shopledger.plans import runs
from shopledger.schema import CLEAN_COLUMNS
from shopledger.sources import storage, tables
from shopledger.sources.conform import conform_invoice_lines


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_load_or_build_reuses_complete_copy_only(spark, edge_raw, scratch):
    path = os.path.join(scratch, "clean")
    built = runs.load_or_build(edge_raw, path)
    assert built.columns == list(CLEAN_COLUMNS)
    assert _multiset(built) == _multiset(cleaning.clean_lines(edge_raw))
    assert storage.is_complete(spark, path)
    # a complete copy is returned as stored, whatever the raw input now holds
    again = runs.load_or_build(edge_raw.limit(0), path)
    assert again.count() == 9
    # a copy without its commit marker (a write cut short) is not complete, so it is rebuilt
    version = storage.latest_version(spark, path).replace("file:", "")
    os.remove(os.path.join(version, "_SUCCESS"))
    assert not storage.is_complete(spark, path)
    rebuilt = runs.load_or_build(edge_raw.limit(3), path)
    assert rebuilt.count() == cleaning.clean_lines(edge_raw.limit(3)).count()
    assert len(storage.complete_versions(spark, path)) == 1


def test_export_json_round_trip(spark, edge_raw, scratch):
    results = runs.run_all(cleaning.clean_lines(edge_raw))
    folder = os.path.join(scratch, "export")
    counts = {r.result_name: r.records for r in storage.export_json(results, folder).collect()}
    assert set(counts) == set(runs.MAIN_RESULTS)
    for name, df in results.items():
        assert counts[name] == df.count()
    run = storage.latest_version(spark, folder).replace("file:", "")

    def first_object(name):
        part = [f for f in os.listdir(os.path.join(run, name)) if f.endswith(".json")][0]
        with open(os.path.join(run, name, part)) as fh:
            return json.loads(fh.readline())

    kpi = first_object("kpis")
    assert kpi["date_range"] == {"start": "2023-12-31 23:59:00", "end": "2024-02-29 12:00:00"}
    first = first_object("customer_retention")
    assert "customer_lifespan_days" in first and "first_purchase" in first
    # a second export is a newer version; the report reads the newest
    storage.export_json(results, folder).collect()
    assert len(storage.complete_versions(spark, folder)) == 2
    back = storage.read_exported(results, folder)
    assert back["kpis"].first().total_orders == 9


def _split_into_files(spark, data_root, folder, parts):
    """Write the sf0.001 invoice lines as ``parts`` files in ``folder``."""
    raw = tables.read_invoice_lines(spark, f"{data_root}/sf0.001")
    chunks = raw.randomSplit([1.0] * parts, seed=7)
    names = []
    for i, chunk in enumerate(chunks):
        out = os.path.join(folder, f"part{i}")
        chunk.coalesce(1).write.parquet(out)
        names.append(out)
    return raw, names


def _land(src, landing, i):
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(landing, f"lines-{i}.parquet"))
