SELECT * FROM campaigns
