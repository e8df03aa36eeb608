"""Model configuration and the single entry point for materializing a model."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tallyhouse.build.strategies import Rebuild, Strategy, View
from tallyhouse.functions.collation import case_insensitive_columns, collate_columns
from tallyhouse.operators.changes import WriteReport
from tallyhouse.operators.checks import Check
from tallyhouse.operators.contracts import Contract
from tallyhouse.sources import scratch
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.layout import Layout
from tallyhouse.sources.table import TableMarkers

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """Configuration for one table. The default is a full rebuild; all other features are opt-in.

    ignore_case: string columns defined with a case-insensitive collation.
    contract: the stored table's contract, including columns its strategy adds and excluding those it consumes.
    post_hooks: called with the run and the model after each build.
    checks: the table's data tests.
    """

    name: str
    strategy: Strategy | View = field(default_factory=Rebuild)
    layout: Layout | None = None
    ignore_case: Sequence[str] = ()
    contract: Contract | None = None
    post_hooks: Sequence[Callable] = ()
    checks: Sequence[Check] = ()
    resource_type: str = "model"


def materialize(
    dataset: Dataset,
    model: Model,
    query: DataFrame | str,
    full_refresh: bool = False,
    markers: TableMarkers | None = None,
) -> WriteReport:
    """Build a model from a DataFrame or from SQL with a `{dataset}` placeholder, then store `markers`.

    The query is evaluated once. If the contract or the write fails, the old table stays readable. An incremental run
    keeps the stored definition: changes to `ignore_case` take effect only with a `full_refresh`, and until then the
    report lists the affected columns.
    """
    df = collate_columns(
        dataset.sql(query) if isinstance(query, str) else query, model.ignore_case
    )
    if isinstance(model.strategy, View):
        df = model.contract.enforce(df) if model.contract else df
        select_list = ", ".join(
            f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in df.dtypes
        )
        needs_cast = model.contract or model.ignore_case
        view_sql = f"SELECT {select_list} FROM ({query})" if needs_cast else query
        dataset.create_view(model.name, view_sql if isinstance(query, str) else df)
        return WriteReport()

    table = dataset.table(
        model.name, model.layout, full_refresh or model.strategy.rebuilds
    )
    table.guard = model.contract and model.contract.enforce
    with scratch.temporary():
        report = model.strategy.write(
            table, scratch.checkpoint_to_disk(df) if model.strategy.rereads else df
        )
    table.set_marks(markers)
    dataset.drop_session_view(model.name)
    pending_cols = sorted(
        case_insensitive_columns(df.schema) ^ case_insensitive_columns(table.schema)
    )
    if pending_cols:
        log.warning(
            "%s: the changed collation of %s awaits a full refresh",
            model.name,
            ", ".join(pending_cols),
        )
    return replace(report, awaiting_full_refresh=tuple(pending_cols))
