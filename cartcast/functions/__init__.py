"""Column expressions shared by the operators; all run inside the JVM."""

from cartcast.functions.expressions import (action_indicator_columns, decay_weight, in_date_window, in_window,
                                            log_score, pair_key, safe_ratio, ts_literal)

__all__ = ["action_indicator_columns", "decay_weight", "in_date_window", "in_window", "log_score",
           "pair_key", "safe_ratio", "ts_literal"]
