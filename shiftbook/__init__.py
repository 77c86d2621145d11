"""shiftbook: layered cleaning and workforce analytics on Spark.

Raw employee and timesheet deliveries are landed as text (bronze), bad rows
are quarantined with a reason (reject), the rest are typed (silver), and a
branch-by-month summary of hours, pay and headcount is built on top (gold),
with a serving copy for analysts.  Everything is expressed with Spark's
DataFrame API so that Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
