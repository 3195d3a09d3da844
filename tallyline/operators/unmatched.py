"""Rows that a multi-account reconciliation leaves without a partner, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.reconcile import attach_accounts, count_amounts, reconcile_pairs


def _seen_from_both_sides(linked: DataFrame, keys: list[str], ledger: list[Column], statement: list[Column]) -> DataFrame:
    """The linked values as each side names them: entries by account number, lines by account name."""
    sides = F.array(
        F.struct(F.lit("ledger").alias("side"), F.col("AccountId").cast("string").alias("party"), *ledger),
        F.struct(F.lit("statement").alias("side"), F.col("AccountName").alias("party"), *statement),
    )
    return linked.select(F.explode(sides).alias("_of")).select("_of.*").select("side", "party", *keys).distinct()


def unmatched_rows(ledger: DataFrame, accounts: DataFrame, statements: DataFrame) -> DataFrame:
    """Every ledger entry and statement line that ``reconcile_accounts`` gives no match.

    ``reason`` is the first condition that no row of the other side meets: ``account`` (none
    is linked to it through the lookup), ``date`` (no linked row has its date), else
    ``amount``. Repeated rows stay repeated. Only different amounts, days and accounts are
    matched with each other; the rows themselves are moved once for each of the three.
    """
    day = ["AccountName", "TranDate"]
    own = count_amounts(attach_accounts(ledger, accounts), ["AccountId", *day])
    bank = count_amounts(statements, day)
    pairs = reconcile_pairs(own, bank, day, base="statement").withColumnRenamed("ledger_AccountId", "AccountId")
    days = own.select("AccountId", *day).distinct().join(bank.select(*day).distinct(), day)
    names = own.select("AccountId", "AccountName").distinct().join(bank.select("AccountName").distinct(), "AccountName")

    date = [F.col("TranDate")]
    amounts = [[*date, F.col(f"{side}_TranAmount").alias("TranAmount")] for side in ("ledger", "stmt")]
    matched = _seen_from_both_sides(pairs, ["TranDate", "TranAmount"], *amounts)
    same_day = _seen_from_both_sides(days, ["TranDate"], date, date).withColumn("_day", F.lit(True))
    linked = _seen_from_both_sides(names, [], [], []).withColumn("_linked", F.lit(True))

    entries = ledger.withColumns({"side": F.lit("ledger"), "party": F.col("AccountId").cast("string")})
    lines = statements.withColumns({"side": F.lit("statement"), "party": F.col("AccountName")})
    rows = entries.unionByName(lines, allowMissingColumns=True)
    left = rows.join(matched, ["side", "party", "TranDate", "TranAmount"], "left_anti")
    left = left.join(same_day, ["side", "party", "TranDate"], "left").join(linked, ["side", "party"], "left")
    reason = F.when(F.col("_linked").isNull(), "account").when(F.col("_day").isNull(), "date").otherwise("amount")
    return left.select(
        "side", reason.alias("reason"), "AccountId", "AccountName", "TranDate", "TranRef", "TranAmount", "Description",
        "StatementFile",
    )
