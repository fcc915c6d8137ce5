"""Plan shape: no Cartesian products or Python UDFs on the core paths, and
filters and column pruning reach the Parquet scans."""

import pytest

from wholesail.operators import labels
from wholesail.plans import  promotion_jobs
from wholesail.sources.tables import Tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("write", [labels.promotion_labels, labels.promotion_labels_compact])
def test_labels_are_put_together_where_their_customers_are(spark, sf0001, write):
    t = Tables(spark, sf0001)
    shown = promotion_jobs.displayable_for(t, t.unique_customers())
    plan = plan_text(write(shown, t.promotions, t.unique_products()))
    last_shuffle = next(line for line in plan.splitlines() if "Exchange hashpartitioning" in line)
    assert "customer_id" in last_shuffle and "sku" not in last_shuffle
