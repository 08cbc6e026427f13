"""tillroll: retail analytics on Spark.

Profiling, cleaning, validation and reporting for the customers, products,
stores, sales reps, order headers, order lines and returns of a multi-channel
retailer, written as lazy DataFrame plans. Start with `tillroll.tables`
(the seven tables as one bundle), `tillroll.plans` (the reports and cleaners)
and `tillroll.jobs` (every job as a function of a session and a folder).
"""
