SELECT * FROM ${merchant_risk_profile}
