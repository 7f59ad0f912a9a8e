"""DuckDB SQL for the class weights. Splits and samples are tested by checking invariants."""

BALANCED_CLASS_WEIGHTS = """
    SELECT sk_id_curr, target,
        count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target))
            AS weight
    FROM application_train"""
