from streamtally.cli import main

main()
