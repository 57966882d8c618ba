"""giftwise: donor administration and bookkeeping migration jobs on Apache Spark.

Operators are plain DataFrame -> DataFrame functions (`giftwise.operators`);
jobs that read the input tables live in `giftwise.plans`; streaming variants
in `giftwise.streaming`; table reads and writes in `giftwise.sources`; shared
column helpers in `giftwise.functions`.
"""
