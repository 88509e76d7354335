"""Check that queries with a SQL equivalent match their reference SQL on sample and edge-case datasets."""

import pytest

from tests.compare import assert_matches_sql
from toteflow.queries import (
    catalog,
    orders,
    orders_sql,
)


def name_of(query):
    return query.__name__


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_new_products_match_reference_sql(spark, folder):
    new_products_df = orders.register_new_products(spark, folder)
    assert_matches_sql(
        new_products_df.drop("product_row"), folder, orders_sql.NEW_PRODUCTS_SQL
    )
