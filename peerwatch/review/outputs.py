"""Specifications and writer for the fourteen review outputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerwatch.sources.outputs import save_csv, save_parquet, save_short_csv
from peerwatch.sources.schemas import RAW_TABLES

_RAW_TABLE_LIST = ",".join(RAW_TABLES)


@dataclass(frozen=True)
class OutputSpec:
    """Write and reconciliation settings for one output.

    The sum of `control_column` is a quick check that two runs saved the same rows. `order` holds
    the SQL sort expressions for CSV output. `grows` marks outputs whose size scales with the
    number of entities; other CSV outputs are written as a single file.
    """

    control_column: str
    order: tuple[str, ...]
    grows: bool = False


OUTPUTS = {
    "merchant_risk_metrics": OutputSpec(
        "turnover", ("-turnover_peer_ratio", "merchant_id"), grows=True
    ),
    "user_behavior_metrics": OutputSpec(
        "total_amount", ("-total_amount_peer_ratio", "user_id"), grows=True
    ),
    "merchant_risk_scores": OutputSpec(
        "risk_score", ("-risk_score", "-turnover_peer_ratio", "merchant_id"), grows=True
    ),
    "user_risk_scores": OutputSpec(
        "risk_score", ("-risk_score", "-total_amount_peer_ratio", "user_id"), grows=True
    ),
    "top_risky_merchants": OutputSpec("risk_score", ("rank",)),
    "top_risky_users": OutputSpec("risk_score", ("rank",)),
    "top_merchants_labelled": OutputSpec("risk_score", ("rank",)),
    "data_quality_summary": OutputSpec(
        "rows", (f"find_in_set(`table`, '{_RAW_TABLE_LIST}')",)
    ),
    "daily_turnover": OutputSpec("amount", ("tx_date",)),
    "amount_histogram": OutputSpec("n", ("bin",)),
    "score_histogram": OutputSpec("n", ("object_type", "bin")),
    "review_digest": OutputSpec("position", ("section", "position")),
    "injected_case_ranks": OutputSpec("rank", ("object_type", "rank"), grows=True),
    "injected_case_recall": OutputSpec(
        "injected_cases_found", ("object_type", "top_n")
    ),
}


def save_output(
    df: DataFrame, output_dir: str | None, name: str, file_format: str = "csv"
) -> DataFrame:
    """Overwrite the named output and return the saved DataFrame."""
    if file_format == "parquet":
        return save_parquet(df, output_dir, name)
    if file_format != "csv":
        raise ValueError(f"outputs are saved as parquet or csv, not {file_format}")
    spec = OUTPUTS[name]
    sort_columns = [F.expr(key) for key in spec.order]
    return (save_csv if spec.grows else save_short_csv)(
        df, output_dir, name, sort_columns
    )
