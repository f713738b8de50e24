"""Transaction monitoring rules and thresholds."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from tellerlake.functions.measures import all_matching_labels

HIGH_VALUE = "HIGH_VALUE"
VERY_HIGH_VALUE = "VERY_HIGH_VALUE"
HIGH_RISK_SENDER = "HIGH_RISK_SENDER"

SEVERITIES = {
    HIGH_VALUE: "Medium",
    VERY_HIGH_VALUE: "Critical",
    HIGH_RISK_SENDER: "High",
}
NEW_ALERT_STATUS = "New"
DISMISSED_STATUS = "Dismissed"


@dataclass(frozen=True)
class Rules:
    """Predicates on a transaction's ``amount`` and its sender's ``risk_score``. Null values never match.

    Attributes:
        high_value: Amounts above this threshold are high-value.
        very_high_value: Amounts at or above this threshold are suspicious regardless of the sender.
        high_risk_score: Minimum risk score at which a sender's high-value transactions are suspicious.
    """

    high_value: int = 50_000
    very_high_value: int = 100_000
    high_risk_score: int = 80

    def is_high_value(self) -> Column:
        return col("amount") > self.high_value

    def is_very_high_value(self) -> Column:
        return col("amount") >= self.very_high_value

    def is_high_risk(self, risk_score_col: str = "risk_score") -> Column:
        return col(risk_score_col) >= self.high_risk_score

    def triggers_any(self) -> Column:
        """Return whether any rule matches. This depends only on the amount, so it can be applied before joins."""
        return self.is_high_value() | self.is_very_high_value()

    def is_suspicious(self, risk_score_col: str = "risk_score") -> Column:
        """Return whether the amount is very high, or high and sent by a high-risk customer. Never null."""
        condition = self.is_very_high_value() | (
            self.is_high_value() & self.is_high_risk(risk_score_col)
        )
        return coalesce(condition, lit(False))

    def triggered(self) -> Column:
        """Return an array column with the names of the triggered rules."""
        return all_matching_labels(
            {
                HIGH_VALUE: self.is_high_value(),
                VERY_HIGH_VALUE: self.is_very_high_value(),
                HIGH_RISK_SENDER: self.is_high_value() & self.is_high_risk(),
            }
        )

    def explanations(self) -> dict[str, str]:
        """Return the text used in alert descriptions for each rule."""
        return {
            HIGH_VALUE: f"exceeds {self.high_value}",
            VERY_HIGH_VALUE: f"reaches {self.very_high_value}",
            HIGH_RISK_SENDER: f"exceeds {self.high_value} and its sender's risk reaches {self.high_risk_score}",
        }


DEFAULT_RULES = Rules()
