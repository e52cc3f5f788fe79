"""Jobs over a folder of filing tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet dataset per table (``itr_dre``, ``itr_bpa``, ``itr_bpp``,
``itr_dre_ind``, ``itr_dfc_mi``, ``dfp_dre``, ``dfp_bpa``, ``dfp_bpp``, ``company_registry``, ``account_codes``). These functions only
wire tables to the transforms in ``ledgerlake.plans``; all logic lives there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import (
    backtest, comparatives, features, ingest, model, quality, ratios, registry, reports, statements, track_record, trailing,
)
from ledgerlake.sources import lake
from ledgerlake.sources.tables import FILING_TABLES, read_table


def _income(spark: SparkSession, root: str) -> DataFrame:
    return statements.income_statement(read_table(spark, root, "itr_dre"))


def income_statement(spark: SparkSession, root: str) -> DataFrame:
    return _income(spark, root)


def income_statement_latest_version(spark: SparkSession, root: str) -> DataFrame:
    return statements.income_statement_latest_version(read_table(spark, root, "itr_dre"))


def balance_assets(spark: SparkSession, root: str) -> DataFrame:
    return statements.balance_assets(read_table(spark, root, "itr_bpa"))


def balance_liabilities(spark: SparkSession, root: str) -> DataFrame:
    return statements.balance_liabilities(read_table(spark, root, "itr_bpp"))


def yearly_income_statement(spark: SparkSession, root: str) -> DataFrame:
    return statements.yearly_income_statement(read_table(spark, root, "dfp_dre"))


def cash_flow_statement(spark: SparkSession, root: str) -> DataFrame:
    return statements.cash_flow_statement(read_table(spark, root, "itr_dfc_mi"))


def statement_panel(spark: SparkSession, root: str) -> DataFrame:
    return statements.statement_panel(
        _income(spark, root), balance_assets(spark, root), balance_liabilities(spark, root)
    )


def balance_sheet_identity(spark: SparkSession, root: str) -> DataFrame:
    assets = statements.build_statement(read_table(spark, root, "itr_bpa"), statements.ASSETS, fill=None)
    liabilities = statements.build_statement(read_table(spark, root, "itr_bpp"), statements.LIABILITIES, fill=None)
    return statements.balance_sheet_identity(assets, liabilities)


def last_twelve_months_income(spark: SparkSession, root: str) -> DataFrame:
    return trailing.last_twelve_months_income(read_table(spark, root, "itr_dre"), read_table(spark, root, "dfp_dre"))


def financial_ratios(spark: SparkSession, root: str) -> DataFrame:
    balances = [read_table(spark, root, t) for t in ("itr_bpa", "itr_bpp", "dfp_bpa", "dfp_bpp")]
    return ratios.financial_ratios(last_twelve_months_income(spark, root), *balances)


def sector_peer_ranking(spark: SparkSession, root: str) -> DataFrame:
    return ratios.sector_peer_ranking(financial_ratios(spark, root), clean_registry(spark, root))


def quarterly_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    return track_record.quarterly_cash_flow(read_table(spark, root, "itr_dfc_mi"), read_table(spark, root, "itr_dre"))


def company_track_record(spark: SparkSession, root: str) -> DataFrame:
    return track_record.company_track_record(read_table(spark, root, "dfp_dre"), read_table(spark, root, "dfp_bpp"))


def restated_comparatives(spark: SparkSession, root: str) -> DataFrame:
    return comparatives.restated_comparatives(read_table(spark, root, "itr_dre"))


def yearly_balance_sheets(spark: SparkSession, root: str) -> DataFrame:
    return statements.yearly_balance_sheets(read_table(spark, root, "dfp_bpa"), read_table(spark, root, "dfp_bpp"))


def parent_company_statements(spark: SparkSession, root: str) -> DataFrame:
    return statements.parent_company_statements(read_table(spark, root, "itr_dre"), read_table(spark, root, "itr_dre_ind"))


def fourth_quarter_income(spark: SparkSession, root: str) -> DataFrame:
    return statements.fourth_quarter_income(read_table(spark, root, "itr_dre"), read_table(spark, root, "dfp_dre"))


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return registry.clean_registry(read_table(spark, root, "company_registry"))


def clean_registry(spark: SparkSession, root: str) -> DataFrame:
    return _registry(spark, root)


def control_flags(spark: SparkSession, root: str) -> DataFrame:
    return registry.control_flags(_registry(spark, root))


def clean_code_table(spark: SparkSession, root: str) -> DataFrame:
    return registry.clean_code_table(read_table(spark, root, "account_codes"))


def strip_non_ascii(spark: SparkSession, root: str) -> DataFrame:
    return registry.strip_company_names(read_table(spark, root, "itr_dre"))


def slugify_account_names(spark: SparkSession, root: str) -> DataFrame:
    return registry.slugify_account_names(*[read_table(spark, root, t) for t in FILING_TABLES])


def profit_features(spark: SparkSession, root: str) -> DataFrame:
    return features.profit_features(_income(spark, root), _registry(spark, root))


def profit_features_forecast(spark: SparkSession, root: str) -> DataFrame:
    return features.profit_features_forecast(_income(spark, root), _registry(spark, root))


def sector_totals_by_period(spark: SparkSession, root: str) -> DataFrame:
    return features.sector_totals_by_period(_income(spark, root), _registry(spark, root))


def sector_quarter_growth(spark: SparkSession, root: str) -> DataFrame:
    return features.sector_quarter_growth(sector_totals_by_period(spark, root))


def company_growth_rates(spark: SparkSession, root: str) -> DataFrame:
    return features.company_growth_rates(_income(spark, root))


def metric_extremes(spark: SparkSession, root: str) -> DataFrame:
    return reports.metric_extremes(_income(spark, root))


def metric_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.metric_summary(_income(spark, root))


def box_statistics(spark: SparkSession, root: str) -> DataFrame:
    return reports.box_statistics(_income(spark, root))


def metric_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.metric_histogram(_income(spark, root))


def company_series(spark: SparkSession, root: str) -> DataFrame:
    """The series of company code 950001."""
    return reports.company_series(_income(spark, root), "950001")


def first_periods(spark: SparkSession, root: str) -> DataFrame:
    return reports.first_periods(_income(spark, root))


def search_companies(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose name contains 'participações' in any case."""
    return reports.search_companies(_income(spark, root), "participações")


def period_segments(spark: SparkSession, root: str) -> DataFrame:
    return reports.period_segments(_income(spark, root))


def peer_metric_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every company as a peer, amounts in thousands."""
    return reports.peer_metric_pairs(_income(spark, root))


def windowed_measures(spark: SparkSession, root: str) -> DataFrame:
    return reports.windowed_measures(_income(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_counts(read_table(spark, root, "itr_dre"))


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_row_report(read_table(spark, root, "itr_dre"))


def validate_filings(spark: SparkSession, root: str) -> DataFrame:
    """Writes the clean and quarantine tables of the income lines and returns the quarantine."""
    raw = read_table(spark, root, "itr_dre")
    path = lake.run_dir(spark, "validated_itr_dre")
    quality.split_valid(raw, path)
    # the quarantine has no folder of its own if every line passes
    stored = spark.read.schema(quality.validation_reasons(raw).schema.add("status", "string")).parquet(path)
    return stored.filter("status = 'quarantine'").select(*raw.columns, "reasons")


def account_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.account_coverage(read_table(spark, root, "itr_dre"))


def period_length_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.period_length_profile({t: read_table(spark, root, t) for t in FILING_TABLES})


def approx_filers_per_quarter(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_filers_per_quarter(read_table(spark, root, "itr_dre"))


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return lake.read_latest_snapshot(read_table(spark, root, "itr_dre"))


def restatement_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.restatement_audit(read_table(spark, root, "itr_dre"))


def late_filings(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_filings(read_table(spark, root, "itr_dre"))


def company_renames(spark: SparkSession, root: str) -> DataFrame:
    return quality.company_renames(_income(spark, root))


def filing_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.filing_gaps(_income(spark, root))


def registry_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.registry_coverage(_income(spark, root), read_table(spark, root, "company_registry"))


def company_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.company_profile(_income(spark, root), _registry(spark, root))


def sector_revenue_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return quality.sector_revenue_quartiles(_income(spark, root), _registry(spark, root))


def sector_revenue_quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return quality.sector_revenue_quartiles_approx(_income(spark, root), _registry(spark, root))


def _stored_features(spark: SparkSession, root: str, run: str) -> DataFrame:
    """The feature table written once under ``run`` and read back: model fitting passes over
    it many times, so its long plan is cut instead of recomputed."""
    path = f"{run}/features"
    profit_features(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    return model.split_rows(profit_features(spark, root))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    return model.assemble_features(profit_features(spark, root))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the previous-row predictor of gross profit per split."""
    return model.lag_predictor_metrics(profit_features(spark, root))


def _assembled(spark: SparkSession, root: str, run: str) -> DataFrame:
    return model.with_split(model.assemble_features(_stored_features(spark, root, run)))


def train_profit_model(spark: SparkSession, root: str) -> DataFrame:
    """Fits and saves the forest under a fresh run folder; returns its metrics per split."""
    run = lake.run_dir(spark, "profit_model")
    _, metrics = model.train_profit_model(_assembled(spark, root, run), f"{run}/model")
    return metrics


def tune_profit_forest(spark: SparkSession, root: str) -> DataFrame:
    run = lake.run_dir(spark, "profit_tuning")
    train = _assembled(spark, root, run).filter("split = 'train'")
    return model.tune_profit_forest(train)


def profit_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Trains and saves the forest, reloads it, scores every row and writes the scores."""
    run = lake.run_dir(spark, "profit_scores")
    assembled = _assembled(spark, root, run)
    model.train_profit_model(assembled, f"{run}/model")
    model.score_rows(f"{run}/model", assembled).write.parquet(f"{run}/scores")
    return spark.read.parquet(f"{run}/scores")


def backtest_profit_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Stores the forecast features once, then tests each year's forecast against the naive one."""
    path = f"{lake.run_dir(spark, 'backtest')}/features"
    profit_features_forecast(spark, root).write.parquet(path)
    return backtest.backtest_metrics(backtest.yearly_forecasts(spark.read.parquet(path)))


def export_features_csv(spark: SparkSession, root: str) -> DataFrame:
    """Exports the feature table as CSV outside the lake layers and reads it back."""
    feats = profit_features(spark, root)
    path = f"{lake.run_dir(spark, 'features_export')}/profit_features_csv"
    lake.export_csv(feats, path)
    return lake.read_export(spark, path, feats.schema)


LANDED_STATEMENTS = ("itr_dre", "itr_bpa", "itr_bpp")


def _land_tables(spark: SparkSession, root: str, lake_root: str) -> None:
    for statement in LANDED_STATEMENTS:
        lake.land_raw(read_table(spark, root, statement), lake_root, statement)


def land_raw_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Lands the three quarterly statements in a fresh raw layer and summarises it."""
    lake_root = lake.run_dir(spark, "lake")
    _land_tables(spark, root, lake_root)
    parts = [lake.snapshot_summary(spark, lake_root, s) for s in LANDED_STATEMENTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def preprocess_statements(spark: SparkSession, root: str) -> DataFrame:
    """Lands the quarterly statements in a fresh lake and builds each wide table for all years."""
    lake_root = lake.run_dir(spark, "lake")
    _land_tables(spark, root, lake_root)
    parts = [ingest.preprocess_statement(spark, lake_root, s) for s in LANDED_STATEMENTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def refresh_statement_years(spark: SparkSession, root: str) -> DataFrame:
    """Applies the income deliveries in extraction order to a stored wide table."""
    return ingest.refresh_statement_years(spark, read_table(spark, root, "itr_dre"), lake.run_dir(spark, "refresh"))
