"""Query entry points for network analysis. The customer graph includes every link ever delivered."""

from pyspark.sql import DataFrame, SparkSession

from tellerlake.model.feeds import (
    ACCOUNT_CUSTOMER,
    CUSTOMER_CUSTOMER,
    CUSTOMERS,
    TRANSACTIONS,
)
from tellerlake.network import customers, flows
from tellerlake.sources.feed_source import FeedSource, open_source


def _read_customer_network(
    source: FeedSource,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        source.current(CUSTOMERS),
        source.drops(ACCOUNT_CUSTOMER),
        source.drops(CUSTOMER_CUSTOMER),
    )


def customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers connected through relationships or shared accounts."""
    return customers.groups(*_read_customer_network(open_source(spark, data_dir)))


def risk_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hops from each customer to the nearest high-risk customer."""
    return customers.risk_proximity(
        *_read_customer_network(open_source(spark, data_dir))
    )


def funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every account that funds from confirmed suspicious transfers could have reached."""
    source = open_source(spark, data_dir)
    return flows.trace_funds(source.current(TRANSACTIONS), source.reviews())


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank centrality in the transfer graph."""
    return flows.flow_rank(open_source(spark, data_dir).current(TRANSACTIONS))
