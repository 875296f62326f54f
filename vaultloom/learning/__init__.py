"""Models trained on vault data for client entity resolution and churn prediction.

All features are categorical, so training first counts the rows per feature combination and then
fits on those counts. The number of combinations does not grow with the data.
"""
