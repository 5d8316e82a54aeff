"""Cleaned input datasets shared by most jobs and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.operators import cleaning, dimensions, panel
from fundlake.operators.frames import join_lookup
from fundlake.sources import files, schemas
from fundlake.sources.raw import RawDatasetReader

# Prices expand to about 30x their file size once forward-filled to every calendar day and sorted.
PRICE_BYTES_PER_TASK = 4 << 20


class Inputs(RawDatasetReader):
    """Reader that exposes a lazily evaluated, cleaned view of each raw dataset in a directory.

    If ``prices_dir`` is set, the price history is read from that directory instead.
    """

    def __init__(
        self, spark: SparkSession, path: str, prices_dir: str | None = None
    ) -> None:
        super().__init__(spark, path)
        self._prices_dir = prices_dir

    def find(self, dataset: schemas.Dataset) -> str | None:
        """Return the dataset's path, or ``None`` if it is missing."""
        if self._prices_dir and dataset == schemas.NAV_HISTORY:
            return RawDatasetReader(self.spark, self._prices_dir).find(dataset)
        return super().find(dataset)

    def funds(self, *extra_attributes: str) -> DataFrame:
        """Return the fund dimension."""
        return dimensions.build_dim_fund(
            self.read(schemas.FUND_MASTER), *extra_attributes
        )

    def prices(self, funds: DataFrame | None = None) -> DataFrame:
        """Return one published price per fund and date, filtering to any ``funds`` before parsing.

        Spark sizes partitions by compressed input, which ignores the growth from forward-filling.
        For a large file, funds are therefore counted eagerly and the data is repartitioned by fund
        for cleaning. The partition count scales with file size to keep partition size about constant.
        """
        raw_df = self.read(schemas.NAV_HISTORY)
        if funds is not None:
            raw_df = join_lookup(raw_df, funds.select("amfi_code"), "amfi_code", "semi")
        (path,) = self.require(schemas.NAV_HISTORY)
        num_tasks = files.size_in_bytes(self.spark, path) // PRICE_BYTES_PER_TASK
        parallelism = self.spark.sparkContext.defaultParallelism
        return cleaning.clean_prices(
            raw_df, max(num_tasks, parallelism) if num_tasks else None
        )

    def daily_prices(self, funds: DataFrame | None = None) -> DataFrame:
        """Return prices forward-filled to every calendar day, optionally filtered to ``funds``."""
        return panel.forward_fill_prices(self.prices(funds))

    def panel(self) -> DataFrame:
        """Return prices, returns and drawdowns for every calendar day."""
        return panel.daily_panel(self.prices())

    def returns(self) -> DataFrame:
        """Compute daily returns for every calendar day except each fund's first."""
        return panel.daily_returns(self.prices())

    def closes(self) -> DataFrame:
        """Return one closing value per market index and date."""
        return cleaning.clean_benchmarks(self.read(schemas.BENCHMARK_INDICES))

    def transactions(self) -> DataFrame:
        """Return valid transactions with normalised labels."""
        return cleaning.clean_transactions(self.read(schemas.INVESTOR_TRANSACTIONS))

    def performance(self) -> DataFrame:
        """Return reported performance records with a valid expense ratio."""
        return cleaning.clean_performance(self.read(schemas.SCHEME_PERFORMANCE))

    def expense_ratios(
        self, source: schemas.Dataset = schemas.SCHEME_PERFORMANCE
    ) -> DataFrame:
        """Return one expense ratio per fund from the performance dataset or the fund master."""
        return cleaning.expense_ratios(self.read(source))

    def house_aum(self) -> DataFrame:
        """Return the parseable AUM snapshots for each fund house."""
        return dimensions.clean_house_aum(self.read(schemas.AUM_BY_FUND_HOUSE))

    def fund_aum(self) -> DataFrame:
        """Return each fund house's AUM snapshots, repeated for each of its funds."""
        return dimensions.build_fact_aum(
            self.read(schemas.AUM_BY_FUND_HOUSE), self.funds()
        )
