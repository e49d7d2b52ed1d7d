"""Attendance feed clean-up and absence analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions import iso_date


def attendance_dedup(attendance: DataFrame) -> DataFrame:
    """Drop exact repeated rows (NULLs equal); rows differing in any column stay,
    so corrections for the same employee and day are kept."""
    return attendance.distinct()


ATTENDANCE_DEDUP_SQL = """
select distinct employee_id, date, status, check_in, check_out, hours_worked from employee_attendance
"""


def next_workday(d):
    """The next Monday-to-Friday date after ``d``."""
    dow = F.dayofweek(d)  # 1 = Sunday ... 7 = Saturday
    return F.date_add(d, F.when(dow == 6, 3).when(dow == 7, 2).otherwise(1))


def attendance_absence_spells(attendance: DataFrame, status: str = "sick_leave") -> DataFrame:
    """Runs of consecutive working days on which an employee has ``status``.

    A day counts once however many rows carry it.  A run continues while each
    day is the next Monday-to-Friday date after the previous one, so a weekend
    inside does not break it.  The window runs per employee over that
    employee's sick days only.
    """
    days = (
        attendance.filter(F.col("status") == status)
        .select("employee_id", iso_date("date").alias("day"))
        .filter(F.col("day").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("employee_id").orderBy("day")
    starts = days.withColumn(
        "_new", F.coalesce(F.col("day") != next_workday(F.lag("day").over(w)), F.lit(True)).cast("int")
    ).withColumn("_spell", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return starts.groupBy("employee_id", "_spell").agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        F.count(F.lit(1)).alias("workdays"),
    ).drop("_spell")


ATTENDANCE_ABSENCE_SPELLS_SQL = """
with d as (select distinct employee_id, try_cast(date as date) as day from employee_attendance
           where status = 'sick_leave' and try_cast(date as date) is not null),
l as (select *, lag(day) over (partition by employee_id order by day) as prev from d),
f as (select *, case when prev is not null and day = prev + (case isodow(prev) when 5 then 3 when 6 then 2 else 1 end)
                     then 0 else 1 end as new from l),
s as (select *, sum(new) over (partition by employee_id order by day rows between unbounded preceding and current row) as spell from f)
select employee_id, min(day) as start_date, max(day) as end_date, count(*) as workdays
from s group by employee_id, spell
"""


def attendance_conflicts(attendance: DataFrame) -> DataFrame:
    """Employee days whose rows disagree: corrections that need review.

    After dropping exact repeats, one row per (employee_id, date) with more
    than one distinct row: the distinct statuses, sorted (NULL left out), and
    the number of distinct rows.
    """
    distinct_rows = attendance.distinct()
    return (
        distinct_rows.groupBy("employee_id", "date")
        .agg(F.count(F.lit(1)).alias("versions"), F.array_sort(F.collect_set("status")).alias("statuses"))
        .filter(F.col("versions") > 1)
        .select("employee_id", "date", "statuses", "versions")
    )


ATTENDANCE_CONFLICTS_SQL = """
with d as (select distinct * from employee_attendance)
select employee_id, date, list_sort(list_distinct(list(status))) as statuses, count(*) as versions
from d group by 1, 2 having count(*) > 1
"""
