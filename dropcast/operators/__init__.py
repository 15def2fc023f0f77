"""Reusable ``DataFrame -> DataFrame`` operators; none of them knows a column name of the recipe.

* ``cleaning``  -- null policies, filters, sentinel values, text-to-number, feature projection
* ``balance``   -- inverse-frequency class weights and their attachment
* ``sampling``  -- keyed, reproducible splits and samples
* ``profile``   -- audits, class counts and shares, outcome breakdowns, correlations, histograms
* ``model``     -- the MLlib pipeline: assemble, standardize, weighted logistic regression, predict, importance
* ``evaluate``  -- accuracy, weighted F1, confusion matrix, exact ROC curve and AUC, binned AUC
* ``rates``     -- events per time window, rate summary, lateness against a watermark
"""
