"""courierlens: Spark reporting jobs for a parcel-delivery customer-service desk.

The package turns raw helpdesk, call-centre, survey, chatbot, social-media and
parcel-issue tables into daily reporting tables.  Everything is written with the
DataFrame API so that Catalyst plans the work and executors do it; Python only
assembles plans.

Layout:
    sources    declared source schemas, readers and table writers
    functions  column expressions (week labels, score bands, SLA status, ...)
    operators  reusable DataFrame -> DataFrame building blocks
    plans      the reporting jobs, one function per report
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
