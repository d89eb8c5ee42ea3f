"""Business reports over Silver and Gold: sales, activity over time and customer segments."""
