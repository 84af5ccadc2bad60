"""Models trained on Spark: cancellation risk, daily rate prediction, arrival forecasting and customer segmentation."""
