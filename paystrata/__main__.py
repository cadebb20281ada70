from paystrata.cli import main

main()
