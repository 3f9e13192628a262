import pytest

from linegauge.cli import main
from linegauge.plans.lake import Gold
from linegauge.sources.scratch import generate_unique_name
from linegauge.streaming.alerts import HOLDS
from tests.support import assert_same_rows


def test_lake_commands_end_to_end(spark, odd_plant, odd_dir, tmp_path, capsys):
    lake = str(tmp_path)
    database = generate_unique_name("gold")
    gold = Gold.of_lake(spark, lake)
    odd_plant.export_csv(f"{lake}/bronze")

    assert (
        main(["silver", f"{lake}/bronze", f"{lake}/silver", "--policy", "strict"]) == 1
    )
    assert "vin_length" in capsys.readouterr().err
    assert main(["workflow", lake, "monday", "--database", database]) == 0
    assert "stages run: silver, gold, catalog" in capsys.readouterr().out

    main(["correct", lake, f"{odd_dir}/inspection_corrections.parquet"])
    main(
        [
            "sql",
            gold.folder,
            "SELECT count(correction_id) AS n FROM fact_inspections",
            "--output",
            f"{lake}/answer",
        ]
    )
    corrected_count = (
        odd_plant.corrections.select("inspection_id").dropna().distinct().count()
    )
    assert spark.read.parquet(f"{lake}/answer").first().n == corrected_count

    null_date_count = gold.fact().read([None]).count()
    main(["backfill", f"{lake}/silver", "--layouts", "dd.MM.yyyy HH:mm:ss"])
    main(["refresh", gold.folder, "--from-silver", f"{lake}/silver"])
    recovered_count = null_date_count - gold.fact().read([None]).count()
    assert (
        recovered_count > 0
        and f"recovered {recovered_count} rows" in capsys.readouterr().out
    )

    main(["revise", lake, f"{odd_dir}/vehicle_revisions.parquet"])
    history_df = gold.table("dim_vehicle_history").read()
    assert (
        history_df.filter("is_current").count()
        == gold.table("dim_vehicle_current").read().count()
    )

    main(["restate", gold.folder, f"{odd_dir}/vehicle_revisions.parquet"])
    assert gold.table("dim_vehicle").read().filter("revision_id = 999").count() == 1

    (tmp_path / "late.csv").write_text("vin,inspection_id\nLATE,1\n")
    main(["append", f"{lake}/late.csv", f"{lake}/silver"])
    main(["refresh", gold.folder, "--from-silver", f"{lake}/silver"])
    assert gold.fact().read().filter("vin = 'LATE'").count() == 1

    main(["stream", "critical-holds", lake, f"{odd_dir}/inspection_logs.parquet"])
    assert gold.table(HOLDS).read().count() > 0
    main(["register", gold.folder, "--database", database])
    main(["compact", f"{gold.folder}/fact_inspections"])
    stdout = capsys.readouterr().out
    assert HOLDS in stdout and "write_id=" in stdout


def test_string_ids_are_preserved_from_exports_to_gold(spark, tmp_path):
    # Synthetic exports with one vehicle.
    exports = {
        "inspection_logs": "inspection_id,vin,station_id,defect_id,timestamp,inspection_duration_seconds\n"
        "I-1,V,S,,2024-01-01T07:00:00,-10\nI-2,V,S,d1,01/01/2024 08:00:00,21\n",
        "vehicles": "vin,model,trim,color\nV,Aster,Base,Red\n",
        "stations": "station_id,zone_name,inspection_type\nS,Body,manual\n",
        "defects": "defect_id,defect_description,severity_level\nNONE,,NONE\nD1,Scratch,MINOR\n",
    }
    (tmp_path / "bronze").mkdir()
    for name, text in exports.items():
        (tmp_path / "bronze" / f"{name}.csv").write_text(text)
    main(["workflow", str(tmp_path), "monday", "--text-ids", "--last-stage", "gold"])
    gold = Gold.of_lake(spark, str(tmp_path))
    assert gold.fact().partitions() == {"20240101"}
    assert_same_rows(
        gold.table("agg_shift_performance").read(), [(20240101, 1, 2, 1, 15.5)]
    )
    main(["publish", str(tmp_path), "--file-format", "orc"])
    assert_same_rows(
        spark.read.orc(f"{tmp_path}/published/gold/fact_inspections"),
        gold.fact().read(),
    )


def test_ingest_counts_accepted_and_rejected_lines(spark, tmp_path, capsys):
    # Synthetic export with a truncated second record.
    (tmp_path / "export.csv").write_text('vin,inspection_id\nA,1\n"B,\n')
    main(["ingest", str(tmp_path / "export.csv"), str(tmp_path / "bronze")])
    assert "accepted 1 lines, rejected 1" in capsys.readouterr().out


def test_saved_model_scores_later_inspections(spark, odd_dir, tmp_path):
    model_path = str(tmp_path / "model")
    scores_path = str(tmp_path / "scores")
    main(["train", "duration", odd_dir, model_path, "--before", "2024-02-29"])
    main(
        [
            "score",
            "duration",
            odd_dir,
            model_path,
            "--since",
            "2024-03-01",
            "--output",
            scores_path,
        ]
    )
    predictions = spark.read.parquet(scores_path).collect()
    assert predictions and all(
        row.inspected_at.month == 3 and row.predicted_seconds > 0 for row in predictions
    )


def test_named_queries(spark, odd_dir, capsys):
    main(["query", "dim_date", odd_dir])
    assert "20240229" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", odd_dir])
