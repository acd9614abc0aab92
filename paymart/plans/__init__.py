"""Jobs that run operators end to end and publish their results.

``cleaning``  landed feed to clean transactions, CSV export, profile and report
``warehouse`` staging to published star schema, mart, checks and row counts
``refresh``   landed feed through cleaning and staging to the mart
``analysis``  every analysis report over the published mart, published in turn
``ledger``    incremental, restartable loading of landed files into staging
``queries``   one entry point per query, each taking (spark, data_dir)
"""
