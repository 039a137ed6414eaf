from datetime import date

import pytest

from tillscope.cli import build_parser, main
from tillscope.plans.catalog import JOBS


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_as_of_today_parses_to_current_date():
    args = build_parser().parse_args(["at_risk_customers", "shop", "--as-of", "today"])
    assert args.as_of == date.today()


def test_reload_tables_defaults_to_one_load():
    assert build_parser().parse_args(["reload_tables", "shop"]).loads == 1


def test_demo_shop_end_to_end(spark, tmp_path, capsys):
    shop_dir = str(tmp_path / "shop")
    output_dir = str(tmp_path / "saved")
    main(["create_demo_shop", shop_dir, "--orders", "321"])
    capsys.readouterr()
    main(["total_orders", shop_dir])
    assert "321" in capsys.readouterr().out
    main(["at_risk_customers", shop_dir, "--as-of", "2023-09-30", "--save", output_dir])
    inactive_days = [
        row.days_since_last_order for row in spark.read.parquet(output_dir).collect()
    ]
    assert inactive_days and 92 <= min(inactive_days) <= max(inactive_days) < 273


def test_create_demo_shop_does_not_overwrite_existing_data(spark, empty_shop):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["create_demo_shop", empty_shop])
