"""Warehouse write path: table storage, seeding, feed loads, the fraud report and the daily job."""
