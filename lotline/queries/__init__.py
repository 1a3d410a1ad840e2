"""Ready-made reports. Each takes a session and the folder of the input tables, and returns a DataFrame.

Reports that store something do so in a new folder of the cluster's shared scratch space. To choose
the output folder, call the job in ``lotline.plans`` or the operator that the report is built on.
"""
